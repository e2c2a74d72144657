-- Distinct sale lines with NULL or zero quantities set to the product's rounded non-zero mean.
WITH d AS (SELECT DISTINCT * FROM venta),
v AS (SELECT IdVenta, IdProducto,
             TRY_CAST(trunc(TRY_CAST(replace(trim(Cantidad), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS x FROM d),
m AS (SELECT IdProducto, sum(CAST(x AS HUGEINT)) FILTER (WHERE x <> 0) AS s, count(x) FILTER (WHERE x <> 0) AS n
      FROM v GROUP BY IdProducto)
SELECT v.IdVenta, v.IdProducto,
       CASE WHEN v.x IS NULL OR v.x = 0 THEN CAST(sign(m.s) * ((2 * abs(m.s) + m.n) // (2 * m.n)) AS INTEGER)
            ELSE v.x END AS Cantidad
FROM v LEFT JOIN m ON v.IdProducto IS NOT DISTINCT FROM m.IdProducto
