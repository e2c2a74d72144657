-- Revenue and buying customers per customer age band.
-- uses: sales
WITH c AS (SELECT ID, TRY_CAST(trunc(TRY_CAST(replace(trim(Edad), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS Edad FROM cliente),
s AS (SELECT sales.IdCliente, Precio * Cantidad AS amount,
             CASE WHEN c.Edad BETWEEN 16 AND 24 THEN '16-24' WHEN c.Edad BETWEEN 25 AND 34 THEN '25-34'
                  WHEN c.Edad BETWEEN 35 AND 44 THEN '35-44' WHEN c.Edad BETWEEN 45 AND 54 THEN '45-54'
                  WHEN c.Edad BETWEEN 55 AND 64 THEN '55-64' WHEN c.Edad BETWEEN 65 AND 100 THEN '65-100'
                  ELSE 'unknown' END AS age_band
      FROM sales LEFT JOIN c ON sales.IdCliente = c.ID WHERE Fecha IS NOT NULL AND Precio IS NOT NULL AND Cantidad IS NOT NULL)
SELECT age_band, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, count(DISTINCT IdCliente) AS customers
FROM s GROUP BY age_band
