-- Customers buying each month and those buying for the first time.
-- uses: sales
WITH cm AS (SELECT DISTINCT IdCliente, CAST(date_trunc('month', Fecha) AS DATE) AS month
            FROM sales WHERE Fecha IS NOT NULL AND Precio IS NOT NULL AND Cantidad IS NOT NULL AND IdCliente IS NOT NULL),
f AS (SELECT IdCliente, min(month) AS first FROM cm GROUP BY IdCliente)
SELECT cm.month, count(*) AS active, count(*) FILTER (WHERE cm.month = f.first) AS new
FROM cm JOIN f ON cm.IdCliente = f.IdCliente GROUP BY cm.month
