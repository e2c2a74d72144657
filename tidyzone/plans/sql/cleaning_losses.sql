-- Per typed raw column: non-NULL values and those that do not parse.
SELECT *, CASE WHEN non_null_values > 0 THEN unparsed_values / non_null_values END AS unparsed_share FROM (
SELECT 'venta' AS table_name, 'Fecha' AS column_name, 'date' AS target_type, count("Fecha") AS non_null_values, count(*) FILTER (WHERE "Fecha" IS NOT NULL AND CASE WHEN regexp_full_match(trim("Fecha"), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim("Fecha") AS DATE) END IS NULL) AS unparsed_values FROM venta
UNION ALL
SELECT 'venta' AS table_name, 'Fecha_Entrega' AS column_name, 'date' AS target_type, count("Fecha_Entrega") AS non_null_values, count(*) FILTER (WHERE "Fecha_Entrega" IS NOT NULL AND CASE WHEN regexp_full_match(trim("Fecha_Entrega"), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim("Fecha_Entrega") AS DATE) END IS NULL) AS unparsed_values FROM venta
UNION ALL
SELECT 'venta' AS table_name, 'Precio' AS column_name, 'decimal' AS target_type, count("Precio") AS non_null_values, count(*) FILTER (WHERE "Precio" IS NOT NULL AND TRY_CAST(replace(trim("Precio"), ',', '.') AS DECIMAL(18,2)) IS NULL) AS unparsed_values FROM venta
UNION ALL
SELECT 'venta' AS table_name, 'Cantidad' AS column_name, 'int' AS target_type, count("Cantidad") AS non_null_values, count(*) FILTER (WHERE "Cantidad" IS NOT NULL AND TRY_CAST(trunc(TRY_CAST(replace(trim("Cantidad"), ',', '.') AS DECIMAL(38,10))) AS INTEGER) IS NULL) AS unparsed_values FROM venta
UNION ALL
SELECT 'compra' AS table_name, 'Fecha' AS column_name, 'date' AS target_type, count("Fecha") AS non_null_values, count(*) FILTER (WHERE "Fecha" IS NOT NULL AND CASE WHEN regexp_full_match(trim("Fecha"), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim("Fecha") AS DATE) END IS NULL) AS unparsed_values FROM compra
UNION ALL
SELECT 'compra' AS table_name, 'Cantidad' AS column_name, 'int' AS target_type, count("Cantidad") AS non_null_values, count(*) FILTER (WHERE "Cantidad" IS NOT NULL AND TRY_CAST(trunc(TRY_CAST(replace(trim("Cantidad"), ',', '.') AS DECIMAL(38,10))) AS INTEGER) IS NULL) AS unparsed_values FROM compra
UNION ALL
SELECT 'compra' AS table_name, 'Precio' AS column_name, 'decimal' AS target_type, count("Precio") AS non_null_values, count(*) FILTER (WHERE "Precio" IS NOT NULL AND TRY_CAST(replace(trim("Precio"), ',', '.') AS DECIMAL(18,2)) IS NULL) AS unparsed_values FROM compra
UNION ALL
SELECT 'gasto' AS table_name, 'Fecha' AS column_name, 'date' AS target_type, count("Fecha") AS non_null_values, count(*) FILTER (WHERE "Fecha" IS NOT NULL AND CASE WHEN regexp_full_match(trim("Fecha"), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim("Fecha") AS DATE) END IS NULL) AS unparsed_values FROM gasto
UNION ALL
SELECT 'gasto' AS table_name, 'Monto' AS column_name, 'decimal' AS target_type, count("Monto") AS non_null_values, count(*) FILTER (WHERE "Monto" IS NOT NULL AND TRY_CAST(replace(trim("Monto"), ',', '.') AS DECIMAL(18,2)) IS NULL) AS unparsed_values FROM gasto
UNION ALL
SELECT 'cliente' AS table_name, 'Edad' AS column_name, 'int' AS target_type, count("Edad") AS non_null_values, count(*) FILTER (WHERE "Edad" IS NOT NULL AND TRY_CAST(trunc(TRY_CAST(replace(trim("Edad"), ',', '.') AS DECIMAL(38,10))) AS INTEGER) IS NULL) AS unparsed_values FROM cliente
UNION ALL
SELECT 'cliente' AS table_name, 'X' AS column_name, 'double' AS target_type, count("X") AS non_null_values, count(*) FILTER (WHERE "X" IS NOT NULL AND TRY_CAST(replace(trim("X"), ',', '.') AS DOUBLE) IS NULL) AS unparsed_values FROM cliente
UNION ALL
SELECT 'cliente' AS table_name, 'Y' AS column_name, 'double' AS target_type, count("Y") AS non_null_values, count(*) FILTER (WHERE "Y" IS NOT NULL AND TRY_CAST(replace(trim("Y"), ',', '.') AS DOUBLE) IS NULL) AS unparsed_values FROM cliente
UNION ALL
SELECT 'producto' AS table_name, 'Precio' AS column_name, 'decimal' AS target_type, count("Precio") AS non_null_values, count(*) FILTER (WHERE "Precio" IS NOT NULL AND TRY_CAST(replace(trim("Precio"), ',', '.') AS DECIMAL(18,2)) IS NULL) AS unparsed_values FROM producto
UNION ALL
SELECT 'empleado' AS table_name, 'Salario' AS column_name, 'decimal' AS target_type, count("Salario") AS non_null_values, count(*) FILTER (WHERE "Salario" IS NOT NULL AND TRY_CAST(replace(trim("Salario"), ',', '.') AS DECIMAL(18,2)) IS NULL) AS unparsed_values FROM empleado
UNION ALL
SELECT 'sucursal' AS table_name, 'Latitud' AS column_name, 'double' AS target_type, count("Latitud") AS non_null_values, count(*) FILTER (WHERE "Latitud" IS NOT NULL AND TRY_CAST(replace(trim("Latitud"), ',', '.') AS DOUBLE) IS NULL) AS unparsed_values FROM sucursal
UNION ALL
SELECT 'sucursal' AS table_name, 'Longitud' AS column_name, 'double' AS target_type, count("Longitud") AS non_null_values, count(*) FILTER (WHERE "Longitud" IS NOT NULL AND TRY_CAST(replace(trim("Longitud"), ',', '.') AS DOUBLE) IS NULL) AS unparsed_values FROM sucursal
UNION ALL
SELECT 'tiposdegasto' AS table_name, 'Monto_Aproximado' AS column_name, 'int' AS target_type, count("Monto_Aproximado") AS non_null_values, count(*) FILTER (WHERE "Monto_Aproximado" IS NOT NULL AND TRY_CAST(trunc(TRY_CAST(replace(trim("Monto_Aproximado"), ',', '.') AS DECIMAL(38,10))) AS INTEGER) IS NULL) AS unparsed_values FROM tiposdegasto
UNION ALL
SELECT 'calendario' AS table_name, 'fecha' AS column_name, 'date' AS target_type, count("fecha") AS non_null_values, count(*) FILTER (WHERE "fecha" IS NOT NULL AND CASE WHEN regexp_full_match(trim("fecha"), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim("fecha") AS DATE) END IS NULL) AS unparsed_values FROM calendario
UNION ALL
SELECT 'calendario' AS table_name, 'anio' AS column_name, 'int' AS target_type, count("anio") AS non_null_values, count(*) FILTER (WHERE "anio" IS NOT NULL AND TRY_CAST(trunc(TRY_CAST(replace(trim("anio"), ',', '.') AS DECIMAL(38,10))) AS INTEGER) IS NULL) AS unparsed_values FROM calendario
UNION ALL
SELECT 'calendario' AS table_name, 'mes' AS column_name, 'int' AS target_type, count("mes") AS non_null_values, count(*) FILTER (WHERE "mes" IS NOT NULL AND TRY_CAST(trunc(TRY_CAST(replace(trim("mes"), ',', '.') AS DECIMAL(38,10))) AS INTEGER) IS NULL) AS unparsed_values FROM calendario
UNION ALL
SELECT 'calendario' AS table_name, 'dia' AS column_name, 'int' AS target_type, count("dia") AS non_null_values, count(*) FILTER (WHERE "dia" IS NOT NULL AND TRY_CAST(trunc(TRY_CAST(replace(trim("dia"), ',', '.') AS DECIMAL(38,10))) AS INTEGER) IS NULL) AS unparsed_values FROM calendario
UNION ALL
SELECT 'calendario' AS table_name, 'trimestre' AS column_name, 'int' AS target_type, count("trimestre") AS non_null_values, count(*) FILTER (WHERE "trimestre" IS NOT NULL AND TRY_CAST(trunc(TRY_CAST(replace(trim("trimestre"), ',', '.') AS DECIMAL(38,10))) AS INTEGER) IS NULL) AS unparsed_values FROM calendario
UNION ALL
SELECT 'calendario' AS table_name, 'semana' AS column_name, 'int' AS target_type, count("semana") AS non_null_values, count(*) FILTER (WHERE "semana" IS NOT NULL AND TRY_CAST(trunc(TRY_CAST(replace(trim("semana"), ',', '.') AS DECIMAL(38,10))) AS INTEGER) IS NULL) AS unparsed_values FROM calendario
)
