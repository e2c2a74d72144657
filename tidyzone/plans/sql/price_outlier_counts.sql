-- Price outliers per product, and one total row.
WITH v AS (SELECT IdVenta, IdProducto, TRY_CAST(replace(trim(Precio), ',', '.') AS DECIMAL(18,2)) AS x FROM venta),
vc AS (SELECT IdProducto, x, count(*) AS n FROM v WHERE x IS NOT NULL GROUP BY IdProducto, x),
cum AS (SELECT *, sum(n) OVER (PARTITION BY IdProducto ORDER BY x) AS c,
               sum(n) OVER (PARTITION BY IdProducto) AS t FROM vc),
q AS (SELECT IdProducto, min(x) FILTER (WHERE 4 * c >= t) AS q1, min(x) FILTER (WHERE 4 * c >= 3 * t) AS q3
      FROM cum GROUP BY IdProducto),
b AS (SELECT IdProducto, greatest(0, q1 - 1.5 * (q3 - q1)) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q),
o AS (SELECT v.IdProducto FROM v JOIN b ON v.IdProducto IS NOT DISTINCT FROM b.IdProducto
      WHERE v.x < b.lower OR v.x > b.upper)
SELECT 'segment' AS scope, IdProducto, count(*) AS outliers FROM o GROUP BY IdProducto
UNION ALL
SELECT 'total', CAST(NULL AS BIGINT), count(*) FROM o
