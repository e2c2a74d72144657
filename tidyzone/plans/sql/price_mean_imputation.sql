-- Distinct sale lines with NULL or zero prices set to the product's non-zero mean, rounded to cents.
WITH d AS (SELECT DISTINCT * FROM venta),
v AS (SELECT IdVenta, IdProducto, TRY_CAST(replace(trim(Precio), ',', '.') AS DECIMAL(18,2)) AS x FROM d),
m AS (SELECT IdProducto, sum(CAST(x * 100 AS HUGEINT)) FILTER (WHERE x <> 0) AS s,
             count(x) FILTER (WHERE x <> 0) AS n
      FROM v GROUP BY IdProducto)
SELECT v.IdVenta, v.IdProducto,
       CASE WHEN v.x IS NULL OR v.x = 0
            THEN CAST(CAST(sign(m.s) * ((2 * abs(m.s) + m.n) // (2 * m.n)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2))
            ELSE v.x END AS Precio
FROM v LEFT JOIN m ON v.IdProducto IS NOT DISTINCT FROM m.IdProducto
