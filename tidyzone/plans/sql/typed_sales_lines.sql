-- Raw sale lines cast to warehouse types; decimal commas do not parse.
SELECT IdVenta,
       CASE WHEN regexp_full_match(trim(Fecha), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(Fecha) AS DATE) END AS Fecha,
       CASE WHEN regexp_full_match(trim(Fecha_Entrega), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(Fecha_Entrega) AS DATE) END AS Fecha_Entrega,
       IdCanal, IdCliente, IdSucursal, IdEmpleado, IdProducto,
       TRY_CAST(trim(Precio) AS DECIMAL(18,2)) AS Precio,
       TRY_CAST(trunc(TRY_CAST(trim(Cantidad) AS DECIMAL(38,10))) AS INTEGER) AS Cantidad
FROM venta
