-- Monthly revenue, sale lines and units per branch from the curated sales.
-- uses: sales
SELECT IdSucursal, CAST(date_trunc('month', Fecha) AS DATE) AS month,
       CAST(sum(Precio * Cantidad) AS DECIMAL(38,2)) AS revenue, count(*) AS sale_lines,
       CAST(sum(Cantidad) AS BIGINT) AS units
FROM sales WHERE Fecha IS NOT NULL AND Precio IS NOT NULL AND Cantidad IS NOT NULL
GROUP BY IdSucursal, month
