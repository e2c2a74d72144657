-- Mean non-zero selling price against mean non-zero purchase cost per product.
-- uses: sales
WITH compra_c AS (SELECT DISTINCT * FROM compra),
cost AS (SELECT IdProducto, avg(TRY_CAST(replace(trim(Precio), ',', '.') AS DECIMAL(18,2))) AS avg_cost
         FROM compra_c WHERE IdProducto IS NOT NULL AND TRY_CAST(replace(trim(Precio), ',', '.') AS DECIMAL(18,2)) <> 0
         GROUP BY IdProducto),
price AS (SELECT IdProducto, avg(Precio) AS avg_price FROM sales
          WHERE IdProducto IS NOT NULL AND Precio <> 0 GROUP BY IdProducto)
SELECT p.IdProducto, CAST(p.avg_price AS DOUBLE) AS avg_price, CAST(c.avg_cost AS DOUBLE) AS avg_cost,
       CAST(p.avg_price AS DOUBLE) - CAST(c.avg_cost AS DOUBLE) AS margin,
       100.0 * (CAST(p.avg_price AS DOUBLE) - CAST(c.avg_cost AS DOUBLE)) / CAST(p.avg_price AS DOUBLE) AS margin_pct
FROM price p JOIN cost c ON p.IdProducto = c.IdProducto
