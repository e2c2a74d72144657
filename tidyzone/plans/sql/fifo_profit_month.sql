-- Monthly profit per product: purchased lots and months as intervals of running unit totals.
-- uses: sales
WITH typed AS (SELECT IdCompra, IdProducto,
                      CASE WHEN regexp_full_match(trim(Fecha), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(Fecha) AS DATE) END AS Fecha,
                      TRY_CAST(trunc(TRY_CAST(replace(trim(Cantidad), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS Cantidad,
                      TRY_CAST(replace(trim(Precio), ',', '.') AS DECIMAL(18,2)) AS Precio
               FROM (SELECT DISTINCT * FROM compra)),
lots AS (SELECT IdProducto, Precio,
                sum(Cantidad) OVER w - Cantidad AS lo, sum(Cantidad) OVER w AS hi
         FROM typed WHERE IdProducto IS NOT NULL AND Fecha IS NOT NULL AND Precio IS NOT NULL AND Cantidad > 0
         WINDOW w AS (PARTITION BY IdProducto ORDER BY Fecha, IdCompra ROWS UNBOUNDED PRECEDING)),
sold AS (SELECT IdProducto, CAST(date_trunc('month', Fecha) AS DATE) AS month,
                sum(Cantidad) AS units, sum(Precio * Cantidad) AS revenue
         FROM sales WHERE IdProducto IS NOT NULL AND Fecha IS NOT NULL AND Precio IS NOT NULL AND Cantidad > 0
         GROUP BY IdProducto, month),
spans AS (SELECT *, sum(units) OVER w - units AS lo, sum(units) OVER w AS hi
          FROM sold WINDOW w AS (PARTITION BY IdProducto ORDER BY month)),
matched AS (SELECT s.IdProducto, s.month, s.units, s.revenue,
                   coalesce(sum(least(s.hi, l.hi) - greatest(s.lo, l.lo)) FILTER (l.hi IS NOT NULL), 0) AS costed,
                   coalesce(sum((least(s.hi, l.hi) - greatest(s.lo, l.lo)) * l.Precio), 0) AS cost
            FROM spans s LEFT JOIN lots l ON l.IdProducto = s.IdProducto AND l.lo < s.hi AND l.hi > s.lo
            GROUP BY ALL)
SELECT IdProducto, month, CAST(units AS BIGINT) AS units, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(cost AS DECIMAL(38,2)) AS cost, CAST(units - costed AS BIGINT) AS uncosted_units,
       CASE WHEN units = costed THEN CAST(revenue - cost AS DECIMAL(38,2)) END AS profit
FROM matched
