-- Recency (to 2024-01-01), frequency and monetary value per buying customer.
-- uses: sales
SELECT IdCliente, max(Fecha) AS last_purchase,
       CAST(date_diff('day', max(Fecha), DATE '2024-01-01') AS INTEGER) AS recency_days,
       count(DISTINCT IdVenta) AS frequency, CAST(sum(Precio * Cantidad) AS DECIMAL(38,2)) AS monetary
FROM sales WHERE Fecha IS NOT NULL AND Precio IS NOT NULL AND Cantidad IS NOT NULL AND IdCliente IS NOT NULL
GROUP BY IdCliente
