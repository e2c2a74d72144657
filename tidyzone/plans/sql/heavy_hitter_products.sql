-- Products holding at least 1% of the sale lines with a product, with exact counts.
WITH c AS (SELECT IdProducto, count(*) AS n FROM venta WHERE IdProducto IS NOT NULL GROUP BY IdProducto),
t AS (SELECT sum(n) AS total FROM c)
SELECT IdProducto, CAST(n AS DOUBLE) AS lines_estimate, n / total AS share FROM c, t WHERE n >= 0.01 * total
