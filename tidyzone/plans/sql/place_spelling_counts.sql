-- Distinct spellings per place column, NULL counted as one value.
WITH vals AS (
SELECT 'cliente' AS table_name, 'Provincia' AS column_name, CAST("Provincia" AS VARCHAR) AS v FROM cliente
UNION ALL
SELECT 'cliente' AS table_name, 'Localidad' AS column_name, CAST("Localidad" AS VARCHAR) AS v FROM cliente
UNION ALL
SELECT 'sucursal' AS table_name, 'Provincia' AS column_name, CAST("Provincia" AS VARCHAR) AS v FROM sucursal
UNION ALL
SELECT 'sucursal' AS table_name, 'Localidad' AS column_name, CAST("Localidad" AS VARCHAR) AS v FROM sucursal
UNION ALL
SELECT 'proveedor' AS table_name, 'City' AS column_name, CAST("City" AS VARCHAR) AS v FROM proveedor
UNION ALL
SELECT 'proveedor' AS table_name, 'State' AS column_name, CAST("State" AS VARCHAR) AS v FROM proveedor
UNION ALL
SELECT 'proveedor' AS table_name, 'Country' AS column_name, CAST("Country" AS VARCHAR) AS v FROM proveedor
UNION ALL
SELECT 'proveedor' AS table_name, 'departamen' AS column_name, CAST("departamen" AS VARCHAR) AS v FROM proveedor),
d AS (SELECT DISTINCT table_name, column_name, v FROM vals)
SELECT table_name, column_name, count(*) AS distinct_count FROM d GROUP BY table_name, column_name
