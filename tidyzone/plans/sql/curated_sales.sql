-- Curated sale lines: distinct raw rows, parsed, prices and quantities repaired per
-- product (outliers to the mode), then NULL/0 imputed with the rounded non-zero mean.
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
