-- Distinct sale lines with outlying prices replaced by their product's most frequent price.
WITH d AS (SELECT DISTINCT * FROM venta),
v AS (SELECT IdVenta, IdProducto, TRY_CAST(replace(trim(Precio), ',', '.') AS DECIMAL(18,2)) AS x FROM d),
vc AS (SELECT IdProducto, x, count(*) AS n FROM v WHERE x IS NOT NULL GROUP BY IdProducto, x),
cum AS (SELECT *, sum(n) OVER (PARTITION BY IdProducto ORDER BY x) AS c,
               sum(n) OVER (PARTITION BY IdProducto) AS t,
               max(n) OVER (PARTITION BY IdProducto) AS top FROM vc),
q AS (SELECT IdProducto, min(x) FILTER (WHERE 4 * c >= t) AS q1, min(x) FILTER (WHERE 4 * c >= 3 * t) AS q3,
             min(x) FILTER (WHERE n = top) AS mode
      FROM cum GROUP BY IdProducto)
SELECT v.IdVenta, v.IdProducto,
       CASE WHEN v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1) THEN q.mode ELSE v.x END AS Precio
FROM v LEFT JOIN q ON v.IdProducto IS NOT DISTINCT FROM q.IdProducto
