-- Share of each year's revenue per sales channel.
-- uses: sales
WITH per AS (SELECT year(Fecha) AS year, IdCanal, CAST(sum(Precio * Cantidad) AS DECIMAL(38,2)) AS revenue
             FROM sales WHERE Fecha IS NOT NULL AND Precio IS NOT NULL AND Cantidad IS NOT NULL GROUP BY year, IdCanal)
SELECT CAST(p.year AS INTEGER) AS year, p.IdCanal, c.DESCRIPCION AS Descripcion, p.revenue,
       CAST(p.revenue AS DOUBLE) / CAST(sum(p.revenue) OVER (PARTITION BY p.year) AS DOUBLE) AS share
FROM per p LEFT JOIN canaldeventa c ON p.IdCanal = c.CODIGO
