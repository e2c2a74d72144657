-- Raw sale lines breaking a load rule, with the first rule broken.
WITH r AS (
  SELECT v.*, CASE
    WHEN v.Fecha IS NULL OR NOT regexp_full_match(v.Fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(v.Fecha AS DATE) IS NULL THEN 'fecha'
    WHEN v.Precio IS NULL OR TRY_CAST(replace(trim(v.Precio), ',', '.') AS DECIMAL(38,10)) IS NULL THEN 'precio'
    WHEN TRY_CAST(replace(trim(v.Cantidad), ',', '.') AS DECIMAL(38,10)) IS NULL
         OR TRY_CAST(replace(trim(v.Cantidad), ',', '.') AS DECIMAL(38,10)) <= 0 THEN 'cantidad'
    WHEN v.IdProducto IS NULL OR NOT EXISTS (SELECT 1 FROM producto p WHERE p.ID_PRODUCTO = v.IdProducto) THEN 'producto'
  END AS reason
  FROM venta v)
SELECT IdVenta, reason, Fecha, Precio, Cantidad, IdProducto FROM r WHERE reason IS NOT NULL
