-- Most frequent non-NULL quantity per product among distinct sale lines, smallest on ties.
WITH d AS (SELECT DISTINCT * FROM venta),
v AS (SELECT IdProducto,
             TRY_CAST(trunc(TRY_CAST(replace(trim(Cantidad), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS x FROM d),
vc AS (SELECT IdProducto, x, count(*) AS n FROM v WHERE x IS NOT NULL GROUP BY IdProducto, x),
m AS (SELECT IdProducto, min(x) FILTER (WHERE n = top) AS mode_value
      FROM (SELECT *, max(n) OVER (PARTITION BY IdProducto) AS top FROM vc) GROUP BY IdProducto),
segs AS (SELECT DISTINCT IdProducto FROM v)
SELECT s.IdProducto, m.mode_value FROM segs s LEFT JOIN m ON s.IdProducto IS NOT DISTINCT FROM m.IdProducto
