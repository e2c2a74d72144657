-- Daily revenue per branch and its running total.
-- uses: sales
WITH per AS (SELECT IdSucursal, Fecha, CAST(sum(Precio * Cantidad) AS DECIMAL(38,2)) AS day_revenue
             FROM sales WHERE Fecha IS NOT NULL AND Precio IS NOT NULL AND Cantidad IS NOT NULL AND IdSucursal IS NOT NULL GROUP BY IdSucursal, Fecha)
SELECT *, CAST(sum(day_revenue) OVER (PARTITION BY IdSucursal ORDER BY Fecha) AS DECIMAL(38,2)) AS running_revenue FROM per
