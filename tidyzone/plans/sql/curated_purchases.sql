-- Distinct purchases, typed; zeros and extremes kept.
SELECT IdCompra, CASE WHEN regexp_full_match(trim(Fecha), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(Fecha) AS DATE) END AS Fecha, IdProducto, TRY_CAST(trunc(TRY_CAST(replace(trim(Cantidad), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS Cantidad, TRY_CAST(replace(trim(Precio), ',', '.') AS DECIMAL(18,2)) AS Precio, IdProveedor
FROM (SELECT DISTINCT * FROM compra)
