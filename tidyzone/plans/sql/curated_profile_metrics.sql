-- Long profile of the curated tables: shapes, duplicates, and per column missing and distinct values.
WITH c_venta AS (
WITH distinct_rows AS (SELECT DISTINCT * FROM venta),
parsed AS (
  SELECT IdVenta,
         CASE WHEN regexp_full_match(trim(Fecha), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(trim(Fecha) AS DATE) END AS Fecha,
         CASE WHEN regexp_full_match(trim(Fecha_Entrega), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(trim(Fecha_Entrega) AS DATE) END AS FechaEntrega,
         IdCanal, IdCliente, IdSucursal, IdEmpleado, IdProducto,
         TRY_CAST(replace(trim(Precio), ',', '.') AS DECIMAL(18,2)) AS Precio,
         TRY_CAST(trunc(TRY_CAST(replace(trim(Cantidad), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS Cantidad
  FROM distinct_rows),
longv AS (
  SELECT 'Precio' AS col, IdProducto AS seg, CAST(Precio AS DECIMAL(28,2)) AS v FROM parsed WHERE Precio IS NOT NULL
  UNION ALL
  SELECT 'Cantidad', IdProducto, CAST(Cantidad AS DECIMAL(28,2)) FROM parsed WHERE Cantidad IS NOT NULL),
vc AS (SELECT col, seg, v, count(*) AS n FROM longv GROUP BY col, seg, v),
cum AS (SELECT *, sum(n) OVER (PARTITION BY col, seg ORDER BY v) AS cumn,
               sum(n) OVER (PARTITION BY col, seg) AS tot,
               max(n) OVER (PARTITION BY col, seg) AS topn FROM vc),
q AS (SELECT col, seg,
             min(v) FILTER (WHERE 4 * cumn >= tot) AS q1,
             min(v) FILTER (WHERE 4 * cumn >= 3 * tot) AS q3,
             min(v) FILTER (WHERE n = topn) AS mode
      FROM cum GROUP BY col, seg),
b AS (SELECT col, seg, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi, mode FROM q),
rep AS (
  SELECT p.*,
         CASE WHEN p.Precio < bp.lo OR p.Precio > bp.hi THEN CAST(bp.mode AS DECIMAL(18,2)) ELSE p.Precio END AS rPrecio,
         CASE WHEN p.Cantidad < bc.lo OR p.Cantidad > bc.hi THEN CAST(bc.mode AS INTEGER) ELSE p.Cantidad END AS rCantidad
  FROM parsed p
  LEFT JOIN b bp ON bp.col = 'Precio' AND bp.seg IS NOT DISTINCT FROM p.IdProducto
  LEFT JOIN b bc ON bc.col = 'Cantidad' AND bc.seg IS NOT DISTINCT FROM p.IdProducto),
means AS (
  SELECT IdProducto AS seg,
         sum(CAST(rPrecio * 100 AS HUGEINT)) FILTER (WHERE rPrecio <> 0) AS sp,
         count(rPrecio) FILTER (WHERE rPrecio <> 0) AS np,
         sum(CAST(rCantidad AS HUGEINT)) FILTER (WHERE rCantidad <> 0) AS sc,
         count(rCantidad) FILTER (WHERE rCantidad <> 0) AS nc
  FROM rep GROUP BY IdProducto)
SELECT r.IdVenta, r.Fecha, r.FechaEntrega, r.IdCanal, r.IdCliente, r.IdSucursal, r.IdEmpleado, r.IdProducto,
       CASE WHEN r.rPrecio IS NULL OR r.rPrecio = 0
            THEN CAST(CAST(sign(m.sp) * ((2 * abs(m.sp) + m.np) // (2 * m.np)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2))
            ELSE r.rPrecio END AS Precio,
       CASE WHEN r.rCantidad IS NULL OR r.rCantidad = 0
            THEN CAST(sign(m.sc) * ((2 * abs(m.sc) + m.nc) // (2 * m.nc)) AS INTEGER)
            ELSE r.rCantidad END AS Cantidad
FROM rep r LEFT JOIN means m ON m.seg IS NOT DISTINCT FROM r.IdProducto
),
c_compra AS (
SELECT IdCompra, CASE WHEN regexp_full_match(trim(Fecha), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(Fecha) AS DATE) END AS Fecha, IdProducto, TRY_CAST(trunc(TRY_CAST(replace(trim(Cantidad), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS Cantidad, TRY_CAST(replace(trim(Precio), ',', '.') AS DECIMAL(18,2)) AS Precio, IdProveedor
FROM (SELECT DISTINCT * FROM compra)
),
c_gasto AS (
SELECT IdGasto, IdSucursal, IdTipoGasto, CASE WHEN regexp_full_match(trim(Fecha), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(Fecha) AS DATE) END AS Fecha, TRY_CAST(replace(trim(Monto), ',', '.') AS DECIMAL(18,2)) AS Monto
FROM (SELECT DISTINCT * FROM gasto)
),
c_cliente AS (
SELECT ID AS IdCliente, CASE
    WHEN nullif(Provincia, ' ') IN ('Valle Alto ', ' Valle Alto', 'VALLE ALTO', 'Pcia. Valle Alto', 'V. Alto') THEN 'Valle Alto'
    WHEN nullif(Provincia, ' ') IN ('Costa  Serena', 'COSTA SERENA', 'Cta. Serena') THEN 'Costa Serena'
    WHEN nullif(Provincia, ' ') IN ('Sierra Grnade', 'sierra grande', 'Sierra Grande ') THEN 'Sierra Grande'
    WHEN nullif(Provincia, ' ') IN ('Llanos Del Sur', 'Llanos d/Sur') THEN 'Llanos del Sur'
    WHEN nullif(Provincia, ' ') IN ('Rio Manso', 'RIO MANSO', 'Río  Manso', 'Río Manso') THEN 'Río Manso'
    WHEN nullif(Provincia, ' ') IN ('Pto. Claro', 'Pto Claro', 'Puerto Claro ') THEN 'Puerto Claro'
    WHEN nullif(Provincia, ' ') IN ('Cap. Norte', 'CapNorte', 'Cdad. Capital Norte', 'Capital') THEN 'Capital Norte'
    ELSE nullif(Provincia, ' ') END AS Provincia,
       nullif(Nombre_y_Apellido, ' ') AS NombreCompleto, nullif(Domicilio, ' ') AS Domicilio,
       nullif(Telefono, ' ') AS Telefono, TRY_CAST(trunc(TRY_CAST(replace(trim(nullif(Edad, ' ')), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS Edad,
       nullif(Localidad, ' ') AS Localidad,
       TRY_CAST(replace(trim(nullif(X, ' ')), ',', '.') AS DOUBLE) AS Longitud,
       TRY_CAST(replace(trim(nullif(Y, ' ')), ',', '.') AS DOUBLE) AS Latitud
FROM cliente
),
c_producto AS (
SELECT ID_PRODUCTO AS IdProducto, nullif(Concepto, ' ') AS Concepto, nullif(Tipo, ' ') AS Tipo,
       TRY_CAST(replace(trim(nullif(Precio, ' ')), ',', '.') AS DECIMAL(18,2)) AS Precio
FROM producto
),
c_empleado AS (
SELECT ID_empleado AS IdEmpleado, Apellido, Nombre, Sucursal, Sector, Cargo, TRY_CAST(replace(trim(Salario), ',', '.') AS DECIMAL(18,2)) AS Salario
FROM (SELECT DISTINCT * FROM empleado)
),
c_sucursal AS (
SELECT ID AS IdSucursal, Sucursal, Direccion, upper(trim(Localidad)) AS Localidad, CASE
    WHEN Provincia IN ('Valle Alto ', ' Valle Alto', 'VALLE ALTO', 'Pcia. Valle Alto', 'V. Alto') THEN 'Valle Alto'
    WHEN Provincia IN ('Costa  Serena', 'COSTA SERENA', 'Cta. Serena') THEN 'Costa Serena'
    WHEN Provincia IN ('Sierra Grnade', 'sierra grande', 'Sierra Grande ') THEN 'Sierra Grande'
    WHEN Provincia IN ('Llanos Del Sur', 'Llanos d/Sur') THEN 'Llanos del Sur'
    WHEN Provincia IN ('Rio Manso', 'RIO MANSO', 'Río  Manso', 'Río Manso') THEN 'Río Manso'
    WHEN Provincia IN ('Pto. Claro', 'Pto Claro', 'Puerto Claro ') THEN 'Puerto Claro'
    WHEN Provincia IN ('Cap. Norte', 'CapNorte', 'Cdad. Capital Norte', 'Capital') THEN 'Capital Norte'
    ELSE Provincia END AS Provincia,
       TRY_CAST(replace(trim(Latitud), ',', '.') AS DOUBLE) AS Latitud,
       TRY_CAST(replace(trim(Longitud), ',', '.') AS DOUBLE) AS Longitud
FROM sucursal
),
c_proveedor AS (
SELECT IDProveedor AS IdProveedor, nullif(Nombre, ' ') AS Nombre, nullif(Address, ' ') AS Direccion,
       nullif(City, ' ') AS Ciudad, nullif(State, ' ') AS Provincia, nullif(Country, ' ') AS Pais,
       nullif(departamen, ' ') AS Localidad
FROM proveedor
),
c_tiposdegasto AS (
SELECT IdTipoGasto, Descripcion, TRY_CAST(trunc(TRY_CAST(replace(trim(Monto_Aproximado), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS MontoAproximado FROM tiposdegasto
),
c_canaldeventa AS (
SELECT CODIGO AS IdCanalVenta, DESCRIPCION AS Descripcion FROM canaldeventa
),
c_calendario AS (
SELECT IdFecha, CASE WHEN regexp_full_match(trim(fecha), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(fecha) AS DATE) END AS Fecha, TRY_CAST(trunc(TRY_CAST(replace(trim(anio), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS Anio, TRY_CAST(trunc(TRY_CAST(replace(trim(mes), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS Mes, TRY_CAST(trunc(TRY_CAST(replace(trim(dia), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS Dia,
       TRY_CAST(trunc(TRY_CAST(replace(trim(trimestre), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS Trimestre, TRY_CAST(trunc(TRY_CAST(replace(trim(semana), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS Semana, dia_nombre AS DiaNombre, mes_nombre AS MesNombre
FROM calendario
)
SELECT 'venta' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'row_count' AS metric, count(*) AS value FROM c_venta
UNION ALL
SELECT 'venta', NULL, 'column_count', 10
UNION ALL
SELECT 'venta', NULL, 'duplicate_groups', count(*) FILTER (WHERE copies > 1) FROM (SELECT *, count(*) AS copies FROM c_venta GROUP BY ALL)
UNION ALL
SELECT 'venta', NULL, 'surplus_rows', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS copies FROM c_venta GROUP BY ALL)
UNION ALL
SELECT 'venta', 'IdVenta', 'null_count', count(*) FILTER (WHERE "IdVenta" IS NULL) FROM c_venta
UNION ALL
SELECT 'venta', 'IdVenta', 'distinct_count', count(DISTINCT "IdVenta") + CAST(count(*) FILTER (WHERE "IdVenta" IS NULL) > 0 AS BIGINT) FROM c_venta
UNION ALL
SELECT 'venta', 'Fecha', 'null_count', count(*) FILTER (WHERE "Fecha" IS NULL) FROM c_venta
UNION ALL
SELECT 'venta', 'Fecha', 'distinct_count', count(DISTINCT "Fecha") + CAST(count(*) FILTER (WHERE "Fecha" IS NULL) > 0 AS BIGINT) FROM c_venta
UNION ALL
SELECT 'venta', 'FechaEntrega', 'null_count', count(*) FILTER (WHERE "FechaEntrega" IS NULL) FROM c_venta
UNION ALL
SELECT 'venta', 'FechaEntrega', 'distinct_count', count(DISTINCT "FechaEntrega") + CAST(count(*) FILTER (WHERE "FechaEntrega" IS NULL) > 0 AS BIGINT) FROM c_venta
UNION ALL
SELECT 'venta', 'IdCanal', 'null_count', count(*) FILTER (WHERE "IdCanal" IS NULL) FROM c_venta
UNION ALL
SELECT 'venta', 'IdCanal', 'distinct_count', count(DISTINCT "IdCanal") + CAST(count(*) FILTER (WHERE "IdCanal" IS NULL) > 0 AS BIGINT) FROM c_venta
UNION ALL
SELECT 'venta', 'IdCliente', 'null_count', count(*) FILTER (WHERE "IdCliente" IS NULL) FROM c_venta
UNION ALL
SELECT 'venta', 'IdCliente', 'distinct_count', count(DISTINCT "IdCliente") + CAST(count(*) FILTER (WHERE "IdCliente" IS NULL) > 0 AS BIGINT) FROM c_venta
UNION ALL
SELECT 'venta', 'IdSucursal', 'null_count', count(*) FILTER (WHERE "IdSucursal" IS NULL) FROM c_venta
UNION ALL
SELECT 'venta', 'IdSucursal', 'distinct_count', count(DISTINCT "IdSucursal") + CAST(count(*) FILTER (WHERE "IdSucursal" IS NULL) > 0 AS BIGINT) FROM c_venta
UNION ALL
SELECT 'venta', 'IdEmpleado', 'null_count', count(*) FILTER (WHERE "IdEmpleado" IS NULL) FROM c_venta
UNION ALL
SELECT 'venta', 'IdEmpleado', 'distinct_count', count(DISTINCT "IdEmpleado") + CAST(count(*) FILTER (WHERE "IdEmpleado" IS NULL) > 0 AS BIGINT) FROM c_venta
UNION ALL
SELECT 'venta', 'IdProducto', 'null_count', count(*) FILTER (WHERE "IdProducto" IS NULL) FROM c_venta
UNION ALL
SELECT 'venta', 'IdProducto', 'distinct_count', count(DISTINCT "IdProducto") + CAST(count(*) FILTER (WHERE "IdProducto" IS NULL) > 0 AS BIGINT) FROM c_venta
UNION ALL
SELECT 'venta', 'Precio', 'null_count', count(*) FILTER (WHERE "Precio" IS NULL) FROM c_venta
UNION ALL
SELECT 'venta', 'Precio', 'distinct_count', count(DISTINCT "Precio") + CAST(count(*) FILTER (WHERE "Precio" IS NULL) > 0 AS BIGINT) FROM c_venta
UNION ALL
SELECT 'venta', 'Cantidad', 'null_count', count(*) FILTER (WHERE "Cantidad" IS NULL) FROM c_venta
UNION ALL
SELECT 'venta', 'Cantidad', 'distinct_count', count(DISTINCT "Cantidad") + CAST(count(*) FILTER (WHERE "Cantidad" IS NULL) > 0 AS BIGINT) FROM c_venta
UNION ALL
SELECT 'compra' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'row_count' AS metric, count(*) AS value FROM c_compra
UNION ALL
SELECT 'compra', NULL, 'column_count', 6
UNION ALL
SELECT 'compra', NULL, 'duplicate_groups', count(*) FILTER (WHERE copies > 1) FROM (SELECT *, count(*) AS copies FROM c_compra GROUP BY ALL)
UNION ALL
SELECT 'compra', NULL, 'surplus_rows', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS copies FROM c_compra GROUP BY ALL)
UNION ALL
SELECT 'compra', 'IdCompra', 'null_count', count(*) FILTER (WHERE "IdCompra" IS NULL) FROM c_compra
UNION ALL
SELECT 'compra', 'IdCompra', 'distinct_count', count(DISTINCT "IdCompra") + CAST(count(*) FILTER (WHERE "IdCompra" IS NULL) > 0 AS BIGINT) FROM c_compra
UNION ALL
SELECT 'compra', 'Fecha', 'null_count', count(*) FILTER (WHERE "Fecha" IS NULL) FROM c_compra
UNION ALL
SELECT 'compra', 'Fecha', 'distinct_count', count(DISTINCT "Fecha") + CAST(count(*) FILTER (WHERE "Fecha" IS NULL) > 0 AS BIGINT) FROM c_compra
UNION ALL
SELECT 'compra', 'IdProducto', 'null_count', count(*) FILTER (WHERE "IdProducto" IS NULL) FROM c_compra
UNION ALL
SELECT 'compra', 'IdProducto', 'distinct_count', count(DISTINCT "IdProducto") + CAST(count(*) FILTER (WHERE "IdProducto" IS NULL) > 0 AS BIGINT) FROM c_compra
UNION ALL
SELECT 'compra', 'Cantidad', 'null_count', count(*) FILTER (WHERE "Cantidad" IS NULL) FROM c_compra
UNION ALL
SELECT 'compra', 'Cantidad', 'distinct_count', count(DISTINCT "Cantidad") + CAST(count(*) FILTER (WHERE "Cantidad" IS NULL) > 0 AS BIGINT) FROM c_compra
UNION ALL
SELECT 'compra', 'Precio', 'null_count', count(*) FILTER (WHERE "Precio" IS NULL) FROM c_compra
UNION ALL
SELECT 'compra', 'Precio', 'distinct_count', count(DISTINCT "Precio") + CAST(count(*) FILTER (WHERE "Precio" IS NULL) > 0 AS BIGINT) FROM c_compra
UNION ALL
SELECT 'compra', 'IdProveedor', 'null_count', count(*) FILTER (WHERE "IdProveedor" IS NULL) FROM c_compra
UNION ALL
SELECT 'compra', 'IdProveedor', 'distinct_count', count(DISTINCT "IdProveedor") + CAST(count(*) FILTER (WHERE "IdProveedor" IS NULL) > 0 AS BIGINT) FROM c_compra
UNION ALL
SELECT 'gasto' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'row_count' AS metric, count(*) AS value FROM c_gasto
UNION ALL
SELECT 'gasto', NULL, 'column_count', 5
UNION ALL
SELECT 'gasto', NULL, 'duplicate_groups', count(*) FILTER (WHERE copies > 1) FROM (SELECT *, count(*) AS copies FROM c_gasto GROUP BY ALL)
UNION ALL
SELECT 'gasto', NULL, 'surplus_rows', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS copies FROM c_gasto GROUP BY ALL)
UNION ALL
SELECT 'gasto', 'IdGasto', 'null_count', count(*) FILTER (WHERE "IdGasto" IS NULL) FROM c_gasto
UNION ALL
SELECT 'gasto', 'IdGasto', 'distinct_count', count(DISTINCT "IdGasto") + CAST(count(*) FILTER (WHERE "IdGasto" IS NULL) > 0 AS BIGINT) FROM c_gasto
UNION ALL
SELECT 'gasto', 'IdSucursal', 'null_count', count(*) FILTER (WHERE "IdSucursal" IS NULL) FROM c_gasto
UNION ALL
SELECT 'gasto', 'IdSucursal', 'distinct_count', count(DISTINCT "IdSucursal") + CAST(count(*) FILTER (WHERE "IdSucursal" IS NULL) > 0 AS BIGINT) FROM c_gasto
UNION ALL
SELECT 'gasto', 'IdTipoGasto', 'null_count', count(*) FILTER (WHERE "IdTipoGasto" IS NULL) FROM c_gasto
UNION ALL
SELECT 'gasto', 'IdTipoGasto', 'distinct_count', count(DISTINCT "IdTipoGasto") + CAST(count(*) FILTER (WHERE "IdTipoGasto" IS NULL) > 0 AS BIGINT) FROM c_gasto
UNION ALL
SELECT 'gasto', 'Fecha', 'null_count', count(*) FILTER (WHERE "Fecha" IS NULL) FROM c_gasto
UNION ALL
SELECT 'gasto', 'Fecha', 'distinct_count', count(DISTINCT "Fecha") + CAST(count(*) FILTER (WHERE "Fecha" IS NULL) > 0 AS BIGINT) FROM c_gasto
UNION ALL
SELECT 'gasto', 'Monto', 'null_count', count(*) FILTER (WHERE "Monto" IS NULL) FROM c_gasto
UNION ALL
SELECT 'gasto', 'Monto', 'distinct_count', count(DISTINCT "Monto") + CAST(count(*) FILTER (WHERE "Monto" IS NULL) > 0 AS BIGINT) FROM c_gasto
UNION ALL
SELECT 'cliente' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'row_count' AS metric, count(*) AS value FROM c_cliente
UNION ALL
SELECT 'cliente', NULL, 'column_count', 9
UNION ALL
SELECT 'cliente', NULL, 'duplicate_groups', count(*) FILTER (WHERE copies > 1) FROM (SELECT *, count(*) AS copies FROM c_cliente GROUP BY ALL)
UNION ALL
SELECT 'cliente', NULL, 'surplus_rows', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS copies FROM c_cliente GROUP BY ALL)
UNION ALL
SELECT 'cliente', 'IdCliente', 'null_count', count(*) FILTER (WHERE "IdCliente" IS NULL) FROM c_cliente
UNION ALL
SELECT 'cliente', 'IdCliente', 'distinct_count', count(DISTINCT "IdCliente") + CAST(count(*) FILTER (WHERE "IdCliente" IS NULL) > 0 AS BIGINT) FROM c_cliente
UNION ALL
SELECT 'cliente', 'Provincia', 'null_count', count(*) FILTER (WHERE "Provincia" IS NULL OR coalesce(isnan(TRY_CAST("Provincia" AS DOUBLE)), false)) FROM c_cliente
UNION ALL
SELECT 'cliente', 'Provincia', 'distinct_count', count(DISTINCT "Provincia") + CAST(count(*) FILTER (WHERE "Provincia" IS NULL) > 0 AS BIGINT) FROM c_cliente
UNION ALL
SELECT 'cliente', 'NombreCompleto', 'null_count', count(*) FILTER (WHERE "NombreCompleto" IS NULL OR coalesce(isnan(TRY_CAST("NombreCompleto" AS DOUBLE)), false)) FROM c_cliente
UNION ALL
SELECT 'cliente', 'NombreCompleto', 'distinct_count', count(DISTINCT "NombreCompleto") + CAST(count(*) FILTER (WHERE "NombreCompleto" IS NULL) > 0 AS BIGINT) FROM c_cliente
UNION ALL
SELECT 'cliente', 'Domicilio', 'null_count', count(*) FILTER (WHERE "Domicilio" IS NULL OR coalesce(isnan(TRY_CAST("Domicilio" AS DOUBLE)), false)) FROM c_cliente
UNION ALL
SELECT 'cliente', 'Domicilio', 'distinct_count', count(DISTINCT "Domicilio") + CAST(count(*) FILTER (WHERE "Domicilio" IS NULL) > 0 AS BIGINT) FROM c_cliente
UNION ALL
SELECT 'cliente', 'Telefono', 'null_count', count(*) FILTER (WHERE "Telefono" IS NULL OR coalesce(isnan(TRY_CAST("Telefono" AS DOUBLE)), false)) FROM c_cliente
UNION ALL
SELECT 'cliente', 'Telefono', 'distinct_count', count(DISTINCT "Telefono") + CAST(count(*) FILTER (WHERE "Telefono" IS NULL) > 0 AS BIGINT) FROM c_cliente
UNION ALL
SELECT 'cliente', 'Edad', 'null_count', count(*) FILTER (WHERE "Edad" IS NULL) FROM c_cliente
UNION ALL
SELECT 'cliente', 'Edad', 'distinct_count', count(DISTINCT "Edad") + CAST(count(*) FILTER (WHERE "Edad" IS NULL) > 0 AS BIGINT) FROM c_cliente
UNION ALL
SELECT 'cliente', 'Localidad', 'null_count', count(*) FILTER (WHERE "Localidad" IS NULL OR coalesce(isnan(TRY_CAST("Localidad" AS DOUBLE)), false)) FROM c_cliente
UNION ALL
SELECT 'cliente', 'Localidad', 'distinct_count', count(DISTINCT "Localidad") + CAST(count(*) FILTER (WHERE "Localidad" IS NULL) > 0 AS BIGINT) FROM c_cliente
UNION ALL
SELECT 'cliente', 'Longitud', 'null_count', count(*) FILTER (WHERE "Longitud" IS NULL OR isnan("Longitud")) FROM c_cliente
UNION ALL
SELECT 'cliente', 'Longitud', 'distinct_count', count(DISTINCT "Longitud") + CAST(count(*) FILTER (WHERE "Longitud" IS NULL) > 0 AS BIGINT) FROM c_cliente
UNION ALL
SELECT 'cliente', 'Latitud', 'null_count', count(*) FILTER (WHERE "Latitud" IS NULL OR isnan("Latitud")) FROM c_cliente
UNION ALL
SELECT 'cliente', 'Latitud', 'distinct_count', count(DISTINCT "Latitud") + CAST(count(*) FILTER (WHERE "Latitud" IS NULL) > 0 AS BIGINT) FROM c_cliente
UNION ALL
SELECT 'producto' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'row_count' AS metric, count(*) AS value FROM c_producto
UNION ALL
SELECT 'producto', NULL, 'column_count', 4
UNION ALL
SELECT 'producto', NULL, 'duplicate_groups', count(*) FILTER (WHERE copies > 1) FROM (SELECT *, count(*) AS copies FROM c_producto GROUP BY ALL)
UNION ALL
SELECT 'producto', NULL, 'surplus_rows', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS copies FROM c_producto GROUP BY ALL)
UNION ALL
SELECT 'producto', 'IdProducto', 'null_count', count(*) FILTER (WHERE "IdProducto" IS NULL) FROM c_producto
UNION ALL
SELECT 'producto', 'IdProducto', 'distinct_count', count(DISTINCT "IdProducto") + CAST(count(*) FILTER (WHERE "IdProducto" IS NULL) > 0 AS BIGINT) FROM c_producto
UNION ALL
SELECT 'producto', 'Concepto', 'null_count', count(*) FILTER (WHERE "Concepto" IS NULL OR coalesce(isnan(TRY_CAST("Concepto" AS DOUBLE)), false)) FROM c_producto
UNION ALL
SELECT 'producto', 'Concepto', 'distinct_count', count(DISTINCT "Concepto") + CAST(count(*) FILTER (WHERE "Concepto" IS NULL) > 0 AS BIGINT) FROM c_producto
UNION ALL
SELECT 'producto', 'Tipo', 'null_count', count(*) FILTER (WHERE "Tipo" IS NULL OR coalesce(isnan(TRY_CAST("Tipo" AS DOUBLE)), false)) FROM c_producto
UNION ALL
SELECT 'producto', 'Tipo', 'distinct_count', count(DISTINCT "Tipo") + CAST(count(*) FILTER (WHERE "Tipo" IS NULL) > 0 AS BIGINT) FROM c_producto
UNION ALL
SELECT 'producto', 'Precio', 'null_count', count(*) FILTER (WHERE "Precio" IS NULL) FROM c_producto
UNION ALL
SELECT 'producto', 'Precio', 'distinct_count', count(DISTINCT "Precio") + CAST(count(*) FILTER (WHERE "Precio" IS NULL) > 0 AS BIGINT) FROM c_producto
UNION ALL
SELECT 'empleado' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'row_count' AS metric, count(*) AS value FROM c_empleado
UNION ALL
SELECT 'empleado', NULL, 'column_count', 7
UNION ALL
SELECT 'empleado', NULL, 'duplicate_groups', count(*) FILTER (WHERE copies > 1) FROM (SELECT *, count(*) AS copies FROM c_empleado GROUP BY ALL)
UNION ALL
SELECT 'empleado', NULL, 'surplus_rows', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS copies FROM c_empleado GROUP BY ALL)
UNION ALL
SELECT 'empleado', 'IdEmpleado', 'null_count', count(*) FILTER (WHERE "IdEmpleado" IS NULL) FROM c_empleado
UNION ALL
SELECT 'empleado', 'IdEmpleado', 'distinct_count', count(DISTINCT "IdEmpleado") + CAST(count(*) FILTER (WHERE "IdEmpleado" IS NULL) > 0 AS BIGINT) FROM c_empleado
UNION ALL
SELECT 'empleado', 'Apellido', 'null_count', count(*) FILTER (WHERE "Apellido" IS NULL OR coalesce(isnan(TRY_CAST("Apellido" AS DOUBLE)), false)) FROM c_empleado
UNION ALL
SELECT 'empleado', 'Apellido', 'distinct_count', count(DISTINCT "Apellido") + CAST(count(*) FILTER (WHERE "Apellido" IS NULL) > 0 AS BIGINT) FROM c_empleado
UNION ALL
SELECT 'empleado', 'Nombre', 'null_count', count(*) FILTER (WHERE "Nombre" IS NULL OR coalesce(isnan(TRY_CAST("Nombre" AS DOUBLE)), false)) FROM c_empleado
UNION ALL
SELECT 'empleado', 'Nombre', 'distinct_count', count(DISTINCT "Nombre") + CAST(count(*) FILTER (WHERE "Nombre" IS NULL) > 0 AS BIGINT) FROM c_empleado
UNION ALL
SELECT 'empleado', 'Sucursal', 'null_count', count(*) FILTER (WHERE "Sucursal" IS NULL OR coalesce(isnan(TRY_CAST("Sucursal" AS DOUBLE)), false)) FROM c_empleado
UNION ALL
SELECT 'empleado', 'Sucursal', 'distinct_count', count(DISTINCT "Sucursal") + CAST(count(*) FILTER (WHERE "Sucursal" IS NULL) > 0 AS BIGINT) FROM c_empleado
UNION ALL
SELECT 'empleado', 'Sector', 'null_count', count(*) FILTER (WHERE "Sector" IS NULL OR coalesce(isnan(TRY_CAST("Sector" AS DOUBLE)), false)) FROM c_empleado
UNION ALL
SELECT 'empleado', 'Sector', 'distinct_count', count(DISTINCT "Sector") + CAST(count(*) FILTER (WHERE "Sector" IS NULL) > 0 AS BIGINT) FROM c_empleado
UNION ALL
SELECT 'empleado', 'Cargo', 'null_count', count(*) FILTER (WHERE "Cargo" IS NULL OR coalesce(isnan(TRY_CAST("Cargo" AS DOUBLE)), false)) FROM c_empleado
UNION ALL
SELECT 'empleado', 'Cargo', 'distinct_count', count(DISTINCT "Cargo") + CAST(count(*) FILTER (WHERE "Cargo" IS NULL) > 0 AS BIGINT) FROM c_empleado
UNION ALL
SELECT 'empleado', 'Salario', 'null_count', count(*) FILTER (WHERE "Salario" IS NULL) FROM c_empleado
UNION ALL
SELECT 'empleado', 'Salario', 'distinct_count', count(DISTINCT "Salario") + CAST(count(*) FILTER (WHERE "Salario" IS NULL) > 0 AS BIGINT) FROM c_empleado
UNION ALL
SELECT 'sucursal' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'row_count' AS metric, count(*) AS value FROM c_sucursal
UNION ALL
SELECT 'sucursal', NULL, 'column_count', 7
UNION ALL
SELECT 'sucursal', NULL, 'duplicate_groups', count(*) FILTER (WHERE copies > 1) FROM (SELECT *, count(*) AS copies FROM c_sucursal GROUP BY ALL)
UNION ALL
SELECT 'sucursal', NULL, 'surplus_rows', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS copies FROM c_sucursal GROUP BY ALL)
UNION ALL
SELECT 'sucursal', 'IdSucursal', 'null_count', count(*) FILTER (WHERE "IdSucursal" IS NULL) FROM c_sucursal
UNION ALL
SELECT 'sucursal', 'IdSucursal', 'distinct_count', count(DISTINCT "IdSucursal") + CAST(count(*) FILTER (WHERE "IdSucursal" IS NULL) > 0 AS BIGINT) FROM c_sucursal
UNION ALL
SELECT 'sucursal', 'Sucursal', 'null_count', count(*) FILTER (WHERE "Sucursal" IS NULL OR coalesce(isnan(TRY_CAST("Sucursal" AS DOUBLE)), false)) FROM c_sucursal
UNION ALL
SELECT 'sucursal', 'Sucursal', 'distinct_count', count(DISTINCT "Sucursal") + CAST(count(*) FILTER (WHERE "Sucursal" IS NULL) > 0 AS BIGINT) FROM c_sucursal
UNION ALL
SELECT 'sucursal', 'Direccion', 'null_count', count(*) FILTER (WHERE "Direccion" IS NULL OR coalesce(isnan(TRY_CAST("Direccion" AS DOUBLE)), false)) FROM c_sucursal
UNION ALL
SELECT 'sucursal', 'Direccion', 'distinct_count', count(DISTINCT "Direccion") + CAST(count(*) FILTER (WHERE "Direccion" IS NULL) > 0 AS BIGINT) FROM c_sucursal
UNION ALL
SELECT 'sucursal', 'Localidad', 'null_count', count(*) FILTER (WHERE "Localidad" IS NULL OR coalesce(isnan(TRY_CAST("Localidad" AS DOUBLE)), false)) FROM c_sucursal
UNION ALL
SELECT 'sucursal', 'Localidad', 'distinct_count', count(DISTINCT "Localidad") + CAST(count(*) FILTER (WHERE "Localidad" IS NULL) > 0 AS BIGINT) FROM c_sucursal
UNION ALL
SELECT 'sucursal', 'Provincia', 'null_count', count(*) FILTER (WHERE "Provincia" IS NULL OR coalesce(isnan(TRY_CAST("Provincia" AS DOUBLE)), false)) FROM c_sucursal
UNION ALL
SELECT 'sucursal', 'Provincia', 'distinct_count', count(DISTINCT "Provincia") + CAST(count(*) FILTER (WHERE "Provincia" IS NULL) > 0 AS BIGINT) FROM c_sucursal
UNION ALL
SELECT 'sucursal', 'Latitud', 'null_count', count(*) FILTER (WHERE "Latitud" IS NULL OR isnan("Latitud")) FROM c_sucursal
UNION ALL
SELECT 'sucursal', 'Latitud', 'distinct_count', count(DISTINCT "Latitud") + CAST(count(*) FILTER (WHERE "Latitud" IS NULL) > 0 AS BIGINT) FROM c_sucursal
UNION ALL
SELECT 'sucursal', 'Longitud', 'null_count', count(*) FILTER (WHERE "Longitud" IS NULL OR isnan("Longitud")) FROM c_sucursal
UNION ALL
SELECT 'sucursal', 'Longitud', 'distinct_count', count(DISTINCT "Longitud") + CAST(count(*) FILTER (WHERE "Longitud" IS NULL) > 0 AS BIGINT) FROM c_sucursal
UNION ALL
SELECT 'proveedor' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'row_count' AS metric, count(*) AS value FROM c_proveedor
UNION ALL
SELECT 'proveedor', NULL, 'column_count', 7
UNION ALL
SELECT 'proveedor', NULL, 'duplicate_groups', count(*) FILTER (WHERE copies > 1) FROM (SELECT *, count(*) AS copies FROM c_proveedor GROUP BY ALL)
UNION ALL
SELECT 'proveedor', NULL, 'surplus_rows', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS copies FROM c_proveedor GROUP BY ALL)
UNION ALL
SELECT 'proveedor', 'IdProveedor', 'null_count', count(*) FILTER (WHERE "IdProveedor" IS NULL) FROM c_proveedor
UNION ALL
SELECT 'proveedor', 'IdProveedor', 'distinct_count', count(DISTINCT "IdProveedor") + CAST(count(*) FILTER (WHERE "IdProveedor" IS NULL) > 0 AS BIGINT) FROM c_proveedor
UNION ALL
SELECT 'proveedor', 'Nombre', 'null_count', count(*) FILTER (WHERE "Nombre" IS NULL OR coalesce(isnan(TRY_CAST("Nombre" AS DOUBLE)), false)) FROM c_proveedor
UNION ALL
SELECT 'proveedor', 'Nombre', 'distinct_count', count(DISTINCT "Nombre") + CAST(count(*) FILTER (WHERE "Nombre" IS NULL) > 0 AS BIGINT) FROM c_proveedor
UNION ALL
SELECT 'proveedor', 'Direccion', 'null_count', count(*) FILTER (WHERE "Direccion" IS NULL OR coalesce(isnan(TRY_CAST("Direccion" AS DOUBLE)), false)) FROM c_proveedor
UNION ALL
SELECT 'proveedor', 'Direccion', 'distinct_count', count(DISTINCT "Direccion") + CAST(count(*) FILTER (WHERE "Direccion" IS NULL) > 0 AS BIGINT) FROM c_proveedor
UNION ALL
SELECT 'proveedor', 'Ciudad', 'null_count', count(*) FILTER (WHERE "Ciudad" IS NULL OR coalesce(isnan(TRY_CAST("Ciudad" AS DOUBLE)), false)) FROM c_proveedor
UNION ALL
SELECT 'proveedor', 'Ciudad', 'distinct_count', count(DISTINCT "Ciudad") + CAST(count(*) FILTER (WHERE "Ciudad" IS NULL) > 0 AS BIGINT) FROM c_proveedor
UNION ALL
SELECT 'proveedor', 'Provincia', 'null_count', count(*) FILTER (WHERE "Provincia" IS NULL OR coalesce(isnan(TRY_CAST("Provincia" AS DOUBLE)), false)) FROM c_proveedor
UNION ALL
SELECT 'proveedor', 'Provincia', 'distinct_count', count(DISTINCT "Provincia") + CAST(count(*) FILTER (WHERE "Provincia" IS NULL) > 0 AS BIGINT) FROM c_proveedor
UNION ALL
SELECT 'proveedor', 'Pais', 'null_count', count(*) FILTER (WHERE "Pais" IS NULL OR coalesce(isnan(TRY_CAST("Pais" AS DOUBLE)), false)) FROM c_proveedor
UNION ALL
SELECT 'proveedor', 'Pais', 'distinct_count', count(DISTINCT "Pais") + CAST(count(*) FILTER (WHERE "Pais" IS NULL) > 0 AS BIGINT) FROM c_proveedor
UNION ALL
SELECT 'proveedor', 'Localidad', 'null_count', count(*) FILTER (WHERE "Localidad" IS NULL OR coalesce(isnan(TRY_CAST("Localidad" AS DOUBLE)), false)) FROM c_proveedor
UNION ALL
SELECT 'proveedor', 'Localidad', 'distinct_count', count(DISTINCT "Localidad") + CAST(count(*) FILTER (WHERE "Localidad" IS NULL) > 0 AS BIGINT) FROM c_proveedor
UNION ALL
SELECT 'tiposdegasto' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'row_count' AS metric, count(*) AS value FROM c_tiposdegasto
UNION ALL
SELECT 'tiposdegasto', NULL, 'column_count', 3
UNION ALL
SELECT 'tiposdegasto', NULL, 'duplicate_groups', count(*) FILTER (WHERE copies > 1) FROM (SELECT *, count(*) AS copies FROM c_tiposdegasto GROUP BY ALL)
UNION ALL
SELECT 'tiposdegasto', NULL, 'surplus_rows', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS copies FROM c_tiposdegasto GROUP BY ALL)
UNION ALL
SELECT 'tiposdegasto', 'IdTipoGasto', 'null_count', count(*) FILTER (WHERE "IdTipoGasto" IS NULL) FROM c_tiposdegasto
UNION ALL
SELECT 'tiposdegasto', 'IdTipoGasto', 'distinct_count', count(DISTINCT "IdTipoGasto") + CAST(count(*) FILTER (WHERE "IdTipoGasto" IS NULL) > 0 AS BIGINT) FROM c_tiposdegasto
UNION ALL
SELECT 'tiposdegasto', 'Descripcion', 'null_count', count(*) FILTER (WHERE "Descripcion" IS NULL OR coalesce(isnan(TRY_CAST("Descripcion" AS DOUBLE)), false)) FROM c_tiposdegasto
UNION ALL
SELECT 'tiposdegasto', 'Descripcion', 'distinct_count', count(DISTINCT "Descripcion") + CAST(count(*) FILTER (WHERE "Descripcion" IS NULL) > 0 AS BIGINT) FROM c_tiposdegasto
UNION ALL
SELECT 'tiposdegasto', 'MontoAproximado', 'null_count', count(*) FILTER (WHERE "MontoAproximado" IS NULL) FROM c_tiposdegasto
UNION ALL
SELECT 'tiposdegasto', 'MontoAproximado', 'distinct_count', count(DISTINCT "MontoAproximado") + CAST(count(*) FILTER (WHERE "MontoAproximado" IS NULL) > 0 AS BIGINT) FROM c_tiposdegasto
UNION ALL
SELECT 'canaldeventa' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'row_count' AS metric, count(*) AS value FROM c_canaldeventa
UNION ALL
SELECT 'canaldeventa', NULL, 'column_count', 2
UNION ALL
SELECT 'canaldeventa', NULL, 'duplicate_groups', count(*) FILTER (WHERE copies > 1) FROM (SELECT *, count(*) AS copies FROM c_canaldeventa GROUP BY ALL)
UNION ALL
SELECT 'canaldeventa', NULL, 'surplus_rows', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS copies FROM c_canaldeventa GROUP BY ALL)
UNION ALL
SELECT 'canaldeventa', 'IdCanalVenta', 'null_count', count(*) FILTER (WHERE "IdCanalVenta" IS NULL) FROM c_canaldeventa
UNION ALL
SELECT 'canaldeventa', 'IdCanalVenta', 'distinct_count', count(DISTINCT "IdCanalVenta") + CAST(count(*) FILTER (WHERE "IdCanalVenta" IS NULL) > 0 AS BIGINT) FROM c_canaldeventa
UNION ALL
SELECT 'canaldeventa', 'Descripcion', 'null_count', count(*) FILTER (WHERE "Descripcion" IS NULL OR coalesce(isnan(TRY_CAST("Descripcion" AS DOUBLE)), false)) FROM c_canaldeventa
UNION ALL
SELECT 'canaldeventa', 'Descripcion', 'distinct_count', count(DISTINCT "Descripcion") + CAST(count(*) FILTER (WHERE "Descripcion" IS NULL) > 0 AS BIGINT) FROM c_canaldeventa
UNION ALL
SELECT 'calendario' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'row_count' AS metric, count(*) AS value FROM c_calendario
UNION ALL
SELECT 'calendario', NULL, 'column_count', 9
UNION ALL
SELECT 'calendario', NULL, 'duplicate_groups', count(*) FILTER (WHERE copies > 1) FROM (SELECT *, count(*) AS copies FROM c_calendario GROUP BY ALL)
UNION ALL
SELECT 'calendario', NULL, 'surplus_rows', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS copies FROM c_calendario GROUP BY ALL)
UNION ALL
SELECT 'calendario', 'IdFecha', 'null_count', count(*) FILTER (WHERE "IdFecha" IS NULL) FROM c_calendario
UNION ALL
SELECT 'calendario', 'IdFecha', 'distinct_count', count(DISTINCT "IdFecha") + CAST(count(*) FILTER (WHERE "IdFecha" IS NULL) > 0 AS BIGINT) FROM c_calendario
UNION ALL
SELECT 'calendario', 'Fecha', 'null_count', count(*) FILTER (WHERE "Fecha" IS NULL) FROM c_calendario
UNION ALL
SELECT 'calendario', 'Fecha', 'distinct_count', count(DISTINCT "Fecha") + CAST(count(*) FILTER (WHERE "Fecha" IS NULL) > 0 AS BIGINT) FROM c_calendario
UNION ALL
SELECT 'calendario', 'Anio', 'null_count', count(*) FILTER (WHERE "Anio" IS NULL) FROM c_calendario
UNION ALL
SELECT 'calendario', 'Anio', 'distinct_count', count(DISTINCT "Anio") + CAST(count(*) FILTER (WHERE "Anio" IS NULL) > 0 AS BIGINT) FROM c_calendario
UNION ALL
SELECT 'calendario', 'Mes', 'null_count', count(*) FILTER (WHERE "Mes" IS NULL) FROM c_calendario
UNION ALL
SELECT 'calendario', 'Mes', 'distinct_count', count(DISTINCT "Mes") + CAST(count(*) FILTER (WHERE "Mes" IS NULL) > 0 AS BIGINT) FROM c_calendario
UNION ALL
SELECT 'calendario', 'Dia', 'null_count', count(*) FILTER (WHERE "Dia" IS NULL) FROM c_calendario
UNION ALL
SELECT 'calendario', 'Dia', 'distinct_count', count(DISTINCT "Dia") + CAST(count(*) FILTER (WHERE "Dia" IS NULL) > 0 AS BIGINT) FROM c_calendario
UNION ALL
SELECT 'calendario', 'Trimestre', 'null_count', count(*) FILTER (WHERE "Trimestre" IS NULL) FROM c_calendario
UNION ALL
SELECT 'calendario', 'Trimestre', 'distinct_count', count(DISTINCT "Trimestre") + CAST(count(*) FILTER (WHERE "Trimestre" IS NULL) > 0 AS BIGINT) FROM c_calendario
UNION ALL
SELECT 'calendario', 'Semana', 'null_count', count(*) FILTER (WHERE "Semana" IS NULL) FROM c_calendario
UNION ALL
SELECT 'calendario', 'Semana', 'distinct_count', count(DISTINCT "Semana") + CAST(count(*) FILTER (WHERE "Semana" IS NULL) > 0 AS BIGINT) FROM c_calendario
UNION ALL
SELECT 'calendario', 'DiaNombre', 'null_count', count(*) FILTER (WHERE "DiaNombre" IS NULL OR coalesce(isnan(TRY_CAST("DiaNombre" AS DOUBLE)), false)) FROM c_calendario
UNION ALL
SELECT 'calendario', 'DiaNombre', 'distinct_count', count(DISTINCT "DiaNombre") + CAST(count(*) FILTER (WHERE "DiaNombre" IS NULL) > 0 AS BIGINT) FROM c_calendario
UNION ALL
SELECT 'calendario', 'MesNombre', 'null_count', count(*) FILTER (WHERE "MesNombre" IS NULL OR coalesce(isnan(TRY_CAST("MesNombre" AS DOUBLE)), false)) FROM c_calendario
UNION ALL
SELECT 'calendario', 'MesNombre', 'distinct_count', count(DISTINCT "MesNombre") + CAST(count(*) FILTER (WHERE "MesNombre" IS NULL) > 0 AS BIGINT) FROM c_calendario
