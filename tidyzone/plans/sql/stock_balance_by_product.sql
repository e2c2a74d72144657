-- Monthly units bought and sold per product, with the running stock balance.
-- uses: sales
WITH c AS (SELECT IdProducto,
                  CASE WHEN regexp_full_match(trim(Fecha), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(Fecha) AS DATE) END AS Fecha,
                  TRY_CAST(trunc(TRY_CAST(replace(trim(Cantidad), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS Cantidad
           FROM (SELECT DISTINCT * FROM compra)),
b AS (SELECT IdProducto, CAST(date_trunc('month', Fecha) AS DATE) AS month, CAST(sum(Cantidad) AS BIGINT) AS purchased
      FROM c WHERE IdProducto IS NOT NULL AND Fecha IS NOT NULL AND Cantidad IS NOT NULL GROUP BY IdProducto, month),
s AS (SELECT IdProducto, CAST(date_trunc('month', Fecha) AS DATE) AS month, CAST(sum(Cantidad) AS BIGINT) AS sold
      FROM sales WHERE IdProducto IS NOT NULL AND Fecha IS NOT NULL AND Cantidad IS NOT NULL GROUP BY IdProducto, month),
j AS (SELECT coalesce(b.IdProducto, s.IdProducto) AS IdProducto, coalesce(b.month, s.month) AS month,
             coalesce(b.purchased, 0) AS purchased, coalesce(s.sold, 0) AS sold
      FROM b FULL JOIN s ON b.IdProducto = s.IdProducto AND b.month = s.month)
SELECT IdProducto, month, purchased, sold,
       CAST(sum(purchased - sold) OVER (PARTITION BY IdProducto ORDER BY month) AS BIGINT) AS balance
FROM j
