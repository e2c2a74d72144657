-- Revenue and sale lines per weekday name through the calendar.
-- uses: sales
WITH cal AS (SELECT TRY_CAST(trim(fecha) AS DATE) AS Fecha, dia_nombre AS DiaNombre FROM calendario)
SELECT cal.DiaNombre, CAST(sum(Precio * Cantidad) AS DECIMAL(38,2)) AS revenue, count(*) AS sale_lines
FROM sales LEFT JOIN cal ON sales.Fecha = cal.Fecha
WHERE sales.Fecha IS NOT NULL AND Precio IS NOT NULL AND Cantidad IS NOT NULL
GROUP BY cal.DiaNombre
