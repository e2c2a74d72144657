-- Days from sale to delivery per sales channel.
-- uses: sales
SELECT IdCanal, count(*) AS sales, avg(date_diff('day', Fecha, FechaEntrega)) AS avg_delay_days,
       CAST(max(date_diff('day', Fecha, FechaEntrega)) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE date_diff('day', Fecha, FechaEntrega) < 0) AS negative_delays
FROM sales WHERE Fecha IS NOT NULL AND FechaEntrega IS NOT NULL
GROUP BY IdCanal
