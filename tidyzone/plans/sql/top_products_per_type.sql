-- Five best-selling products by units within each product type (ties kept).
-- uses: sales
WITH units AS (SELECT IdProducto, CAST(sum(Cantidad) AS BIGINT) AS units FROM sales
               WHERE IdProducto IS NOT NULL AND Cantidad IS NOT NULL GROUP BY IdProducto),
prod AS (SELECT ID_PRODUCTO AS IdProducto, nullif(Concepto, ' ') AS Concepto, nullif(Tipo, ' ') AS Tipo FROM producto),
ranked AS (SELECT p.Tipo, u.IdProducto, p.Concepto, u.units,
                  CAST(rank() OVER (PARTITION BY p.Tipo ORDER BY u.units DESC) AS INTEGER) AS rank
           FROM units u JOIN prod p ON u.IdProducto = p.IdProducto)
SELECT * FROM ranked WHERE units > 0 AND rank <= 5
