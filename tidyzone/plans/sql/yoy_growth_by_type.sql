-- Yearly revenue per product type and growth against the year before.
-- uses: sales
WITH p AS (SELECT ID_PRODUCTO, nullif(Tipo, ' ') AS Tipo FROM producto),
per AS (SELECT p.Tipo, year(s.Fecha) AS year, CAST(sum(s.Precio * s.Cantidad) AS DECIMAL(38,2)) AS revenue
        FROM sales s LEFT JOIN p ON s.IdProducto = p.ID_PRODUCTO
        WHERE s.Fecha IS NOT NULL AND s.Precio IS NOT NULL AND s.Cantidad IS NOT NULL GROUP BY p.Tipo, year)
SELECT a.Tipo, CAST(a.year AS INTEGER) AS year, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS growth
FROM per a LEFT JOIN per b ON a.Tipo IS NOT DISTINCT FROM b.Tipo AND a.year = b.year + 1
