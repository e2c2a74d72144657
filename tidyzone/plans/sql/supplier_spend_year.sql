-- Yearly purchase spend, units and purchases per supplier.
WITH c AS (SELECT IdProveedor,
                  CASE WHEN regexp_full_match(trim(Fecha), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(Fecha) AS DATE) END AS Fecha,
                  TRY_CAST(replace(trim(Precio), ',', '.') AS DECIMAL(18,2)) AS Precio,
                  TRY_CAST(trunc(TRY_CAST(replace(trim(Cantidad), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS Cantidad
           FROM (SELECT DISTINCT * FROM compra)),
per AS (SELECT IdProveedor, year(Fecha) AS year, CAST(sum(Precio * Cantidad) AS DECIMAL(38,2)) AS spend,
               CAST(sum(Cantidad) AS BIGINT) AS units, count(*) AS purchases
        FROM c WHERE Fecha IS NOT NULL AND Precio IS NOT NULL AND Cantidad IS NOT NULL GROUP BY IdProveedor, year)
SELECT p.IdProveedor, CAST(p.year AS INTEGER) AS year, nullif(s.Nombre, ' ') AS Nombre, p.spend, p.units, p.purchases
FROM per p LEFT JOIN proveedor s ON p.IdProveedor = s.IDProveedor
