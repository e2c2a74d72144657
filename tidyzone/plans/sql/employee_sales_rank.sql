-- Top three sellers per branch by revenue (dense ranking, ties kept).
-- uses: sales
WITH per AS (SELECT IdSucursal, IdEmpleado, CAST(sum(Precio * Cantidad) AS DECIMAL(38,2)) AS revenue
             FROM sales WHERE Fecha IS NOT NULL AND Precio IS NOT NULL AND Cantidad IS NOT NULL AND IdSucursal IS NOT NULL AND IdEmpleado IS NOT NULL GROUP BY IdSucursal, IdEmpleado)
SELECT * FROM (SELECT *, CAST(dense_rank() OVER (PARTITION BY IdSucursal ORDER BY revenue DESC) AS INTEGER) AS rank FROM per)
WHERE rank <= 3
