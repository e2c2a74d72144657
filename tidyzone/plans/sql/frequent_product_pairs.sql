-- Pairs of products that at least one percent of all customers bought both of.
WITH bought AS (SELECT DISTINCT IdCliente AS c, IdProducto AS p FROM venta
                WHERE IdCliente IS NOT NULL AND IdProducto IS NOT NULL),
total AS (SELECT count(DISTINCT c) AS n FROM bought),
buyers AS (SELECT p, count(*) AS k FROM bought GROUP BY p),
pairs AS (SELECT x.p AS a, y.p AS b, count(*) AS k
          FROM bought x JOIN bought y ON x.c = y.c AND x.p < y.p GROUP BY x.p, y.p)
SELECT a AS product_a, b AS product_b, pairs.k AS customers,
       CAST(pairs.k AS DOUBLE) * n / (CAST(x.k AS DOUBLE) * y.k) AS lift
FROM pairs CROSS JOIN total JOIN buyers x ON x.p = a JOIN buyers y ON y.p = b
WHERE 100 * pairs.k >= n
