-- Rows holding two or more NULLs, per raw table with any.
SELECT * FROM (
SELECT 'venta' AS table_name, count(*) FILTER (WHERE CAST("IdVenta" IS NULL AS INTEGER) + CAST("Fecha" IS NULL AS INTEGER) + CAST("Fecha_Entrega" IS NULL AS INTEGER) + CAST("IdCanal" IS NULL AS INTEGER) + CAST("IdCliente" IS NULL AS INTEGER) + CAST("IdSucursal" IS NULL AS INTEGER) + CAST("IdEmpleado" IS NULL AS INTEGER) + CAST("IdProducto" IS NULL AS INTEGER) + CAST("Precio" IS NULL AS INTEGER) + CAST("Cantidad" IS NULL AS INTEGER) >= 2) AS sparse_rows FROM venta
UNION ALL
SELECT 'compra' AS table_name, count(*) FILTER (WHERE CAST("IdCompra" IS NULL AS INTEGER) + CAST("Fecha" IS NULL AS INTEGER) + CAST("IdProducto" IS NULL AS INTEGER) + CAST("Cantidad" IS NULL AS INTEGER) + CAST("Precio" IS NULL AS INTEGER) + CAST("IdProveedor" IS NULL AS INTEGER) >= 2) AS sparse_rows FROM compra
UNION ALL
SELECT 'gasto' AS table_name, count(*) FILTER (WHERE CAST("IdGasto" IS NULL AS INTEGER) + CAST("IdSucursal" IS NULL AS INTEGER) + CAST("IdTipoGasto" IS NULL AS INTEGER) + CAST("Fecha" IS NULL AS INTEGER) + CAST("Monto" IS NULL AS INTEGER) >= 2) AS sparse_rows FROM gasto
UNION ALL
SELECT 'cliente' AS table_name, count(*) FILTER (WHERE CAST("ID" IS NULL AS INTEGER) + CAST("Provincia" IS NULL AS INTEGER) + CAST("Nombre_y_Apellido" IS NULL AS INTEGER) + CAST("Domicilio" IS NULL AS INTEGER) + CAST("Telefono" IS NULL AS INTEGER) + CAST("Edad" IS NULL AS INTEGER) + CAST("Localidad" IS NULL AS INTEGER) + CAST("X" IS NULL AS INTEGER) + CAST("Y" IS NULL AS INTEGER) + CAST("col10" IS NULL AS INTEGER) >= 2) AS sparse_rows FROM cliente
UNION ALL
SELECT 'producto' AS table_name, count(*) FILTER (WHERE CAST("ID_PRODUCTO" IS NULL AS INTEGER) + CAST("Concepto" IS NULL AS INTEGER) + CAST("Tipo" IS NULL AS INTEGER) + CAST("Precio" IS NULL AS INTEGER) >= 2) AS sparse_rows FROM producto
UNION ALL
SELECT 'empleado' AS table_name, count(*) FILTER (WHERE CAST("ID_empleado" IS NULL AS INTEGER) + CAST("Apellido" IS NULL AS INTEGER) + CAST("Nombre" IS NULL AS INTEGER) + CAST("Sucursal" IS NULL AS INTEGER) + CAST("Sector" IS NULL AS INTEGER) + CAST("Cargo" IS NULL AS INTEGER) + CAST("Salario" IS NULL AS INTEGER) >= 2) AS sparse_rows FROM empleado
UNION ALL
SELECT 'sucursal' AS table_name, count(*) FILTER (WHERE CAST("ID" IS NULL AS INTEGER) + CAST("Sucursal" IS NULL AS INTEGER) + CAST("Direccion" IS NULL AS INTEGER) + CAST("Localidad" IS NULL AS INTEGER) + CAST("Provincia" IS NULL AS INTEGER) + CAST("Latitud" IS NULL AS INTEGER) + CAST("Longitud" IS NULL AS INTEGER) >= 2) AS sparse_rows FROM sucursal
UNION ALL
SELECT 'proveedor' AS table_name, count(*) FILTER (WHERE CAST("IDProveedor" IS NULL AS INTEGER) + CAST("Nombre" IS NULL AS INTEGER) + CAST("Address" IS NULL AS INTEGER) + CAST("City" IS NULL AS INTEGER) + CAST("State" IS NULL AS INTEGER) + CAST("Country" IS NULL AS INTEGER) + CAST("departamen" IS NULL AS INTEGER) >= 2) AS sparse_rows FROM proveedor
UNION ALL
SELECT 'tiposdegasto' AS table_name, count(*) FILTER (WHERE CAST("IdTipoGasto" IS NULL AS INTEGER) + CAST("Descripcion" IS NULL AS INTEGER) + CAST("Monto_Aproximado" IS NULL AS INTEGER) >= 2) AS sparse_rows FROM tiposdegasto
UNION ALL
SELECT 'canaldeventa' AS table_name, count(*) FILTER (WHERE CAST("CODIGO" IS NULL AS INTEGER) + CAST("DESCRIPCION" IS NULL AS INTEGER) >= 2) AS sparse_rows FROM canaldeventa
UNION ALL
SELECT 'calendario' AS table_name, count(*) FILTER (WHERE CAST("IdFecha" IS NULL AS INTEGER) + CAST("fecha" IS NULL AS INTEGER) + CAST("anio" IS NULL AS INTEGER) + CAST("mes" IS NULL AS INTEGER) + CAST("dia" IS NULL AS INTEGER) + CAST("trimestre" IS NULL AS INTEGER) + CAST("semana" IS NULL AS INTEGER) + CAST("dia_nombre" IS NULL AS INTEGER) + CAST("mes_nombre" IS NULL AS INTEGER) >= 2) AS sparse_rows FROM calendario
) WHERE sparse_rows > 0
