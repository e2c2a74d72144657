-- Raw sale lines with two or more NULLs, with their NULL count.
SELECT *, CAST(CAST("IdVenta" IS NULL AS INTEGER) + CAST("Fecha" IS NULL AS INTEGER) + CAST("Fecha_Entrega" IS NULL AS INTEGER) + CAST("IdCanal" IS NULL AS INTEGER) + CAST("IdCliente" IS NULL AS INTEGER) + CAST("IdSucursal" IS NULL AS INTEGER) + CAST("IdEmpleado" IS NULL AS INTEGER) + CAST("IdProducto" IS NULL AS INTEGER) + CAST("Precio" IS NULL AS INTEGER) + CAST("Cantidad" IS NULL AS INTEGER) AS INTEGER) AS null_count FROM venta WHERE CAST("IdVenta" IS NULL AS INTEGER) + CAST("Fecha" IS NULL AS INTEGER) + CAST("Fecha_Entrega" IS NULL AS INTEGER) + CAST("IdCanal" IS NULL AS INTEGER) + CAST("IdCliente" IS NULL AS INTEGER) + CAST("IdSucursal" IS NULL AS INTEGER) + CAST("IdEmpleado" IS NULL AS INTEGER) + CAST("IdProducto" IS NULL AS INTEGER) + CAST("Precio" IS NULL AS INTEGER) + CAST("Cantidad" IS NULL AS INTEGER) >= 2
