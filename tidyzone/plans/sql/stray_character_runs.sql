-- First run of characters other than digits, dot and minus in numeric text columns.
WITH vals AS (
SELECT 'venta' AS table_name, 'Fecha' AS column_name, CAST("Fecha" AS VARCHAR) AS v FROM venta
UNION ALL
SELECT 'venta' AS table_name, 'Fecha_Entrega' AS column_name, CAST("Fecha_Entrega" AS VARCHAR) AS v FROM venta
UNION ALL
SELECT 'venta' AS table_name, 'Precio' AS column_name, CAST("Precio" AS VARCHAR) AS v FROM venta
UNION ALL
SELECT 'venta' AS table_name, 'Cantidad' AS column_name, CAST("Cantidad" AS VARCHAR) AS v FROM venta
UNION ALL
SELECT 'compra' AS table_name, 'Fecha' AS column_name, CAST("Fecha" AS VARCHAR) AS v FROM compra
UNION ALL
SELECT 'compra' AS table_name, 'Cantidad' AS column_name, CAST("Cantidad" AS VARCHAR) AS v FROM compra
UNION ALL
SELECT 'compra' AS table_name, 'Precio' AS column_name, CAST("Precio" AS VARCHAR) AS v FROM compra
UNION ALL
SELECT 'gasto' AS table_name, 'Fecha' AS column_name, CAST("Fecha" AS VARCHAR) AS v FROM gasto
UNION ALL
SELECT 'gasto' AS table_name, 'Monto' AS column_name, CAST("Monto" AS VARCHAR) AS v FROM gasto
UNION ALL
SELECT 'cliente' AS table_name, 'Edad' AS column_name, CAST("Edad" AS VARCHAR) AS v FROM cliente
UNION ALL
SELECT 'cliente' AS table_name, 'X' AS column_name, CAST("X" AS VARCHAR) AS v FROM cliente
UNION ALL
SELECT 'cliente' AS table_name, 'Y' AS column_name, CAST("Y" AS VARCHAR) AS v FROM cliente
UNION ALL
SELECT 'producto' AS table_name, 'Precio' AS column_name, CAST("Precio" AS VARCHAR) AS v FROM producto
UNION ALL
SELECT 'empleado' AS table_name, 'Salario' AS column_name, CAST("Salario" AS VARCHAR) AS v FROM empleado
UNION ALL
SELECT 'sucursal' AS table_name, 'Latitud' AS column_name, CAST("Latitud" AS VARCHAR) AS v FROM sucursal
UNION ALL
SELECT 'sucursal' AS table_name, 'Longitud' AS column_name, CAST("Longitud" AS VARCHAR) AS v FROM sucursal),
runs AS (SELECT table_name, column_name, regexp_extract(v, '[^0-9.\-]+', 0) AS stray FROM vals WHERE v IS NOT NULL)
SELECT table_name, column_name, stray, count(*) AS value_count FROM runs WHERE stray <> ''
GROUP BY table_name, column_name, stray
