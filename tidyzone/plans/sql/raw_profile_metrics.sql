-- Long profile of the raw tables: table shapes and duplicates, and per column missing and distinct values.
SELECT 'venta' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'row_count' AS metric, count(*) AS value FROM venta
UNION ALL
SELECT 'venta', NULL, 'column_count', 10
UNION ALL
SELECT 'venta', NULL, 'duplicate_groups', count(*) FILTER (WHERE copies > 1) FROM (SELECT *, count(*) AS copies FROM venta GROUP BY ALL)
UNION ALL
SELECT 'venta', NULL, 'surplus_rows', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS copies FROM venta GROUP BY ALL)
UNION ALL
SELECT 'venta', 'IdVenta', 'null_count', count(*) FILTER (WHERE "IdVenta" IS NULL) FROM venta
UNION ALL
SELECT 'venta', 'IdVenta', 'distinct_count', count(DISTINCT "IdVenta") + CAST(count(*) FILTER (WHERE "IdVenta" IS NULL) > 0 AS BIGINT) FROM venta
UNION ALL
SELECT 'venta', 'Fecha', 'null_count', count(*) FILTER (WHERE "Fecha" IS NULL OR coalesce(isnan(TRY_CAST("Fecha" AS DOUBLE)), false)) FROM venta
UNION ALL
SELECT 'venta', 'Fecha', 'distinct_count', count(DISTINCT "Fecha") + CAST(count(*) FILTER (WHERE "Fecha" IS NULL) > 0 AS BIGINT) FROM venta
UNION ALL
SELECT 'venta', 'Fecha_Entrega', 'null_count', count(*) FILTER (WHERE "Fecha_Entrega" IS NULL OR coalesce(isnan(TRY_CAST("Fecha_Entrega" AS DOUBLE)), false)) FROM venta
UNION ALL
SELECT 'venta', 'Fecha_Entrega', 'distinct_count', count(DISTINCT "Fecha_Entrega") + CAST(count(*) FILTER (WHERE "Fecha_Entrega" IS NULL) > 0 AS BIGINT) FROM venta
UNION ALL
SELECT 'venta', 'IdCanal', 'null_count', count(*) FILTER (WHERE "IdCanal" IS NULL) FROM venta
UNION ALL
SELECT 'venta', 'IdCanal', 'distinct_count', count(DISTINCT "IdCanal") + CAST(count(*) FILTER (WHERE "IdCanal" IS NULL) > 0 AS BIGINT) FROM venta
UNION ALL
SELECT 'venta', 'IdCliente', 'null_count', count(*) FILTER (WHERE "IdCliente" IS NULL) FROM venta
UNION ALL
SELECT 'venta', 'IdCliente', 'distinct_count', count(DISTINCT "IdCliente") + CAST(count(*) FILTER (WHERE "IdCliente" IS NULL) > 0 AS BIGINT) FROM venta
UNION ALL
SELECT 'venta', 'IdSucursal', 'null_count', count(*) FILTER (WHERE "IdSucursal" IS NULL) FROM venta
UNION ALL
SELECT 'venta', 'IdSucursal', 'distinct_count', count(DISTINCT "IdSucursal") + CAST(count(*) FILTER (WHERE "IdSucursal" IS NULL) > 0 AS BIGINT) FROM venta
UNION ALL
SELECT 'venta', 'IdEmpleado', 'null_count', count(*) FILTER (WHERE "IdEmpleado" IS NULL) FROM venta
UNION ALL
SELECT 'venta', 'IdEmpleado', 'distinct_count', count(DISTINCT "IdEmpleado") + CAST(count(*) FILTER (WHERE "IdEmpleado" IS NULL) > 0 AS BIGINT) FROM venta
UNION ALL
SELECT 'venta', 'IdProducto', 'null_count', count(*) FILTER (WHERE "IdProducto" IS NULL) FROM venta
UNION ALL
SELECT 'venta', 'IdProducto', 'distinct_count', count(DISTINCT "IdProducto") + CAST(count(*) FILTER (WHERE "IdProducto" IS NULL) > 0 AS BIGINT) FROM venta
UNION ALL
SELECT 'venta', 'Precio', 'null_count', count(*) FILTER (WHERE "Precio" IS NULL OR coalesce(isnan(TRY_CAST("Precio" AS DOUBLE)), false)) FROM venta
UNION ALL
SELECT 'venta', 'Precio', 'distinct_count', count(DISTINCT "Precio") + CAST(count(*) FILTER (WHERE "Precio" IS NULL) > 0 AS BIGINT) FROM venta
UNION ALL
SELECT 'venta', 'Cantidad', 'null_count', count(*) FILTER (WHERE "Cantidad" IS NULL OR coalesce(isnan(TRY_CAST("Cantidad" AS DOUBLE)), false)) FROM venta
UNION ALL
SELECT 'venta', 'Cantidad', 'distinct_count', count(DISTINCT "Cantidad") + CAST(count(*) FILTER (WHERE "Cantidad" IS NULL) > 0 AS BIGINT) FROM venta
UNION ALL
SELECT 'compra' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'row_count' AS metric, count(*) AS value FROM compra
UNION ALL
SELECT 'compra', NULL, 'column_count', 6
UNION ALL
SELECT 'compra', NULL, 'duplicate_groups', count(*) FILTER (WHERE copies > 1) FROM (SELECT *, count(*) AS copies FROM compra GROUP BY ALL)
UNION ALL
SELECT 'compra', NULL, 'surplus_rows', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS copies FROM compra GROUP BY ALL)
UNION ALL
SELECT 'compra', 'IdCompra', 'null_count', count(*) FILTER (WHERE "IdCompra" IS NULL) FROM compra
UNION ALL
SELECT 'compra', 'IdCompra', 'distinct_count', count(DISTINCT "IdCompra") + CAST(count(*) FILTER (WHERE "IdCompra" IS NULL) > 0 AS BIGINT) FROM compra
UNION ALL
SELECT 'compra', 'Fecha', 'null_count', count(*) FILTER (WHERE "Fecha" IS NULL OR coalesce(isnan(TRY_CAST("Fecha" AS DOUBLE)), false)) FROM compra
UNION ALL
SELECT 'compra', 'Fecha', 'distinct_count', count(DISTINCT "Fecha") + CAST(count(*) FILTER (WHERE "Fecha" IS NULL) > 0 AS BIGINT) FROM compra
UNION ALL
SELECT 'compra', 'IdProducto', 'null_count', count(*) FILTER (WHERE "IdProducto" IS NULL) FROM compra
UNION ALL
SELECT 'compra', 'IdProducto', 'distinct_count', count(DISTINCT "IdProducto") + CAST(count(*) FILTER (WHERE "IdProducto" IS NULL) > 0 AS BIGINT) FROM compra
UNION ALL
SELECT 'compra', 'Cantidad', 'null_count', count(*) FILTER (WHERE "Cantidad" IS NULL OR coalesce(isnan(TRY_CAST("Cantidad" AS DOUBLE)), false)) FROM compra
UNION ALL
SELECT 'compra', 'Cantidad', 'distinct_count', count(DISTINCT "Cantidad") + CAST(count(*) FILTER (WHERE "Cantidad" IS NULL) > 0 AS BIGINT) FROM compra
UNION ALL
SELECT 'compra', 'Precio', 'null_count', count(*) FILTER (WHERE "Precio" IS NULL OR coalesce(isnan(TRY_CAST("Precio" AS DOUBLE)), false)) FROM compra
UNION ALL
SELECT 'compra', 'Precio', 'distinct_count', count(DISTINCT "Precio") + CAST(count(*) FILTER (WHERE "Precio" IS NULL) > 0 AS BIGINT) FROM compra
UNION ALL
SELECT 'compra', 'IdProveedor', 'null_count', count(*) FILTER (WHERE "IdProveedor" IS NULL) FROM compra
UNION ALL
SELECT 'compra', 'IdProveedor', 'distinct_count', count(DISTINCT "IdProveedor") + CAST(count(*) FILTER (WHERE "IdProveedor" IS NULL) > 0 AS BIGINT) FROM compra
UNION ALL
SELECT 'gasto' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'row_count' AS metric, count(*) AS value FROM gasto
UNION ALL
SELECT 'gasto', NULL, 'column_count', 5
UNION ALL
SELECT 'gasto', NULL, 'duplicate_groups', count(*) FILTER (WHERE copies > 1) FROM (SELECT *, count(*) AS copies FROM gasto GROUP BY ALL)
UNION ALL
SELECT 'gasto', NULL, 'surplus_rows', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS copies FROM gasto GROUP BY ALL)
UNION ALL
SELECT 'gasto', 'IdGasto', 'null_count', count(*) FILTER (WHERE "IdGasto" IS NULL) FROM gasto
UNION ALL
SELECT 'gasto', 'IdGasto', 'distinct_count', count(DISTINCT "IdGasto") + CAST(count(*) FILTER (WHERE "IdGasto" IS NULL) > 0 AS BIGINT) FROM gasto
UNION ALL
SELECT 'gasto', 'IdSucursal', 'null_count', count(*) FILTER (WHERE "IdSucursal" IS NULL) FROM gasto
UNION ALL
SELECT 'gasto', 'IdSucursal', 'distinct_count', count(DISTINCT "IdSucursal") + CAST(count(*) FILTER (WHERE "IdSucursal" IS NULL) > 0 AS BIGINT) FROM gasto
UNION ALL
SELECT 'gasto', 'IdTipoGasto', 'null_count', count(*) FILTER (WHERE "IdTipoGasto" IS NULL) FROM gasto
UNION ALL
SELECT 'gasto', 'IdTipoGasto', 'distinct_count', count(DISTINCT "IdTipoGasto") + CAST(count(*) FILTER (WHERE "IdTipoGasto" IS NULL) > 0 AS BIGINT) FROM gasto
UNION ALL
SELECT 'gasto', 'Fecha', 'null_count', count(*) FILTER (WHERE "Fecha" IS NULL OR coalesce(isnan(TRY_CAST("Fecha" AS DOUBLE)), false)) FROM gasto
UNION ALL
SELECT 'gasto', 'Fecha', 'distinct_count', count(DISTINCT "Fecha") + CAST(count(*) FILTER (WHERE "Fecha" IS NULL) > 0 AS BIGINT) FROM gasto
UNION ALL
SELECT 'gasto', 'Monto', 'null_count', count(*) FILTER (WHERE "Monto" IS NULL OR coalesce(isnan(TRY_CAST("Monto" AS DOUBLE)), false)) FROM gasto
UNION ALL
SELECT 'gasto', 'Monto', 'distinct_count', count(DISTINCT "Monto") + CAST(count(*) FILTER (WHERE "Monto" IS NULL) > 0 AS BIGINT) FROM gasto
UNION ALL
SELECT 'cliente' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'row_count' AS metric, count(*) AS value FROM cliente
UNION ALL
SELECT 'cliente', NULL, 'column_count', 10
UNION ALL
SELECT 'cliente', NULL, 'duplicate_groups', count(*) FILTER (WHERE copies > 1) FROM (SELECT *, count(*) AS copies FROM cliente GROUP BY ALL)
UNION ALL
SELECT 'cliente', NULL, 'surplus_rows', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS copies FROM cliente GROUP BY ALL)
UNION ALL
SELECT 'cliente', 'ID', 'null_count', count(*) FILTER (WHERE "ID" IS NULL) FROM cliente
UNION ALL
SELECT 'cliente', 'ID', 'distinct_count', count(DISTINCT "ID") + CAST(count(*) FILTER (WHERE "ID" IS NULL) > 0 AS BIGINT) FROM cliente
UNION ALL
SELECT 'cliente', 'Provincia', 'null_count', count(*) FILTER (WHERE "Provincia" IS NULL OR coalesce(isnan(TRY_CAST("Provincia" AS DOUBLE)), false)) FROM cliente
UNION ALL
SELECT 'cliente', 'Provincia', 'distinct_count', count(DISTINCT "Provincia") + CAST(count(*) FILTER (WHERE "Provincia" IS NULL) > 0 AS BIGINT) FROM cliente
UNION ALL
SELECT 'cliente', 'Nombre_y_Apellido', 'null_count', count(*) FILTER (WHERE "Nombre_y_Apellido" IS NULL OR coalesce(isnan(TRY_CAST("Nombre_y_Apellido" AS DOUBLE)), false)) FROM cliente
UNION ALL
SELECT 'cliente', 'Nombre_y_Apellido', 'distinct_count', count(DISTINCT "Nombre_y_Apellido") + CAST(count(*) FILTER (WHERE "Nombre_y_Apellido" IS NULL) > 0 AS BIGINT) FROM cliente
UNION ALL
SELECT 'cliente', 'Domicilio', 'null_count', count(*) FILTER (WHERE "Domicilio" IS NULL OR coalesce(isnan(TRY_CAST("Domicilio" AS DOUBLE)), false)) FROM cliente
UNION ALL
SELECT 'cliente', 'Domicilio', 'distinct_count', count(DISTINCT "Domicilio") + CAST(count(*) FILTER (WHERE "Domicilio" IS NULL) > 0 AS BIGINT) FROM cliente
UNION ALL
SELECT 'cliente', 'Telefono', 'null_count', count(*) FILTER (WHERE "Telefono" IS NULL OR coalesce(isnan(TRY_CAST("Telefono" AS DOUBLE)), false)) FROM cliente
UNION ALL
SELECT 'cliente', 'Telefono', 'distinct_count', count(DISTINCT "Telefono") + CAST(count(*) FILTER (WHERE "Telefono" IS NULL) > 0 AS BIGINT) FROM cliente
UNION ALL
SELECT 'cliente', 'Edad', 'null_count', count(*) FILTER (WHERE "Edad" IS NULL OR coalesce(isnan(TRY_CAST("Edad" AS DOUBLE)), false)) FROM cliente
UNION ALL
SELECT 'cliente', 'Edad', 'distinct_count', count(DISTINCT "Edad") + CAST(count(*) FILTER (WHERE "Edad" IS NULL) > 0 AS BIGINT) FROM cliente
UNION ALL
SELECT 'cliente', 'Localidad', 'null_count', count(*) FILTER (WHERE "Localidad" IS NULL OR coalesce(isnan(TRY_CAST("Localidad" AS DOUBLE)), false)) FROM cliente
UNION ALL
SELECT 'cliente', 'Localidad', 'distinct_count', count(DISTINCT "Localidad") + CAST(count(*) FILTER (WHERE "Localidad" IS NULL) > 0 AS BIGINT) FROM cliente
UNION ALL
SELECT 'cliente', 'X', 'null_count', count(*) FILTER (WHERE "X" IS NULL OR coalesce(isnan(TRY_CAST("X" AS DOUBLE)), false)) FROM cliente
UNION ALL
SELECT 'cliente', 'X', 'distinct_count', count(DISTINCT "X") + CAST(count(*) FILTER (WHERE "X" IS NULL) > 0 AS BIGINT) FROM cliente
UNION ALL
SELECT 'cliente', 'Y', 'null_count', count(*) FILTER (WHERE "Y" IS NULL OR coalesce(isnan(TRY_CAST("Y" AS DOUBLE)), false)) FROM cliente
UNION ALL
SELECT 'cliente', 'Y', 'distinct_count', count(DISTINCT "Y") + CAST(count(*) FILTER (WHERE "Y" IS NULL) > 0 AS BIGINT) FROM cliente
UNION ALL
SELECT 'cliente', 'col10', 'null_count', count(*) FILTER (WHERE "col10" IS NULL OR coalesce(isnan(TRY_CAST("col10" AS DOUBLE)), false)) FROM cliente
UNION ALL
SELECT 'cliente', 'col10', 'distinct_count', count(DISTINCT "col10") + CAST(count(*) FILTER (WHERE "col10" IS NULL) > 0 AS BIGINT) FROM cliente
UNION ALL
SELECT 'producto' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'row_count' AS metric, count(*) AS value FROM producto
UNION ALL
SELECT 'producto', NULL, 'column_count', 4
UNION ALL
SELECT 'producto', NULL, 'duplicate_groups', count(*) FILTER (WHERE copies > 1) FROM (SELECT *, count(*) AS copies FROM producto GROUP BY ALL)
UNION ALL
SELECT 'producto', NULL, 'surplus_rows', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS copies FROM producto GROUP BY ALL)
UNION ALL
SELECT 'producto', 'ID_PRODUCTO', 'null_count', count(*) FILTER (WHERE "ID_PRODUCTO" IS NULL) FROM producto
UNION ALL
SELECT 'producto', 'ID_PRODUCTO', 'distinct_count', count(DISTINCT "ID_PRODUCTO") + CAST(count(*) FILTER (WHERE "ID_PRODUCTO" IS NULL) > 0 AS BIGINT) FROM producto
UNION ALL
SELECT 'producto', 'Concepto', 'null_count', count(*) FILTER (WHERE "Concepto" IS NULL OR coalesce(isnan(TRY_CAST("Concepto" AS DOUBLE)), false)) FROM producto
UNION ALL
SELECT 'producto', 'Concepto', 'distinct_count', count(DISTINCT "Concepto") + CAST(count(*) FILTER (WHERE "Concepto" IS NULL) > 0 AS BIGINT) FROM producto
UNION ALL
SELECT 'producto', 'Tipo', 'null_count', count(*) FILTER (WHERE "Tipo" IS NULL OR coalesce(isnan(TRY_CAST("Tipo" AS DOUBLE)), false)) FROM producto
UNION ALL
SELECT 'producto', 'Tipo', 'distinct_count', count(DISTINCT "Tipo") + CAST(count(*) FILTER (WHERE "Tipo" IS NULL) > 0 AS BIGINT) FROM producto
UNION ALL
SELECT 'producto', 'Precio', 'null_count', count(*) FILTER (WHERE "Precio" IS NULL OR coalesce(isnan(TRY_CAST("Precio" AS DOUBLE)), false)) FROM producto
UNION ALL
SELECT 'producto', 'Precio', 'distinct_count', count(DISTINCT "Precio") + CAST(count(*) FILTER (WHERE "Precio" IS NULL) > 0 AS BIGINT) FROM producto
UNION ALL
SELECT 'empleado' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'row_count' AS metric, count(*) AS value FROM empleado
UNION ALL
SELECT 'empleado', NULL, 'column_count', 7
UNION ALL
SELECT 'empleado', NULL, 'duplicate_groups', count(*) FILTER (WHERE copies > 1) FROM (SELECT *, count(*) AS copies FROM empleado GROUP BY ALL)
UNION ALL
SELECT 'empleado', NULL, 'surplus_rows', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS copies FROM empleado GROUP BY ALL)
UNION ALL
SELECT 'empleado', 'ID_empleado', 'null_count', count(*) FILTER (WHERE "ID_empleado" IS NULL) FROM empleado
UNION ALL
SELECT 'empleado', 'ID_empleado', 'distinct_count', count(DISTINCT "ID_empleado") + CAST(count(*) FILTER (WHERE "ID_empleado" IS NULL) > 0 AS BIGINT) FROM empleado
UNION ALL
SELECT 'empleado', 'Apellido', 'null_count', count(*) FILTER (WHERE "Apellido" IS NULL OR coalesce(isnan(TRY_CAST("Apellido" AS DOUBLE)), false)) FROM empleado
UNION ALL
SELECT 'empleado', 'Apellido', 'distinct_count', count(DISTINCT "Apellido") + CAST(count(*) FILTER (WHERE "Apellido" IS NULL) > 0 AS BIGINT) FROM empleado
UNION ALL
SELECT 'empleado', 'Nombre', 'null_count', count(*) FILTER (WHERE "Nombre" IS NULL OR coalesce(isnan(TRY_CAST("Nombre" AS DOUBLE)), false)) FROM empleado
UNION ALL
SELECT 'empleado', 'Nombre', 'distinct_count', count(DISTINCT "Nombre") + CAST(count(*) FILTER (WHERE "Nombre" IS NULL) > 0 AS BIGINT) FROM empleado
UNION ALL
SELECT 'empleado', 'Sucursal', 'null_count', count(*) FILTER (WHERE "Sucursal" IS NULL OR coalesce(isnan(TRY_CAST("Sucursal" AS DOUBLE)), false)) FROM empleado
UNION ALL
SELECT 'empleado', 'Sucursal', 'distinct_count', count(DISTINCT "Sucursal") + CAST(count(*) FILTER (WHERE "Sucursal" IS NULL) > 0 AS BIGINT) FROM empleado
UNION ALL
SELECT 'empleado', 'Sector', 'null_count', count(*) FILTER (WHERE "Sector" IS NULL OR coalesce(isnan(TRY_CAST("Sector" AS DOUBLE)), false)) FROM empleado
UNION ALL
SELECT 'empleado', 'Sector', 'distinct_count', count(DISTINCT "Sector") + CAST(count(*) FILTER (WHERE "Sector" IS NULL) > 0 AS BIGINT) FROM empleado
UNION ALL
SELECT 'empleado', 'Cargo', 'null_count', count(*) FILTER (WHERE "Cargo" IS NULL OR coalesce(isnan(TRY_CAST("Cargo" AS DOUBLE)), false)) FROM empleado
UNION ALL
SELECT 'empleado', 'Cargo', 'distinct_count', count(DISTINCT "Cargo") + CAST(count(*) FILTER (WHERE "Cargo" IS NULL) > 0 AS BIGINT) FROM empleado
UNION ALL
SELECT 'empleado', 'Salario', 'null_count', count(*) FILTER (WHERE "Salario" IS NULL OR coalesce(isnan(TRY_CAST("Salario" AS DOUBLE)), false)) FROM empleado
UNION ALL
SELECT 'empleado', 'Salario', 'distinct_count', count(DISTINCT "Salario") + CAST(count(*) FILTER (WHERE "Salario" IS NULL) > 0 AS BIGINT) FROM empleado
UNION ALL
SELECT 'sucursal' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'row_count' AS metric, count(*) AS value FROM sucursal
UNION ALL
SELECT 'sucursal', NULL, 'column_count', 7
UNION ALL
SELECT 'sucursal', NULL, 'duplicate_groups', count(*) FILTER (WHERE copies > 1) FROM (SELECT *, count(*) AS copies FROM sucursal GROUP BY ALL)
UNION ALL
SELECT 'sucursal', NULL, 'surplus_rows', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS copies FROM sucursal GROUP BY ALL)
UNION ALL
SELECT 'sucursal', 'ID', 'null_count', count(*) FILTER (WHERE "ID" IS NULL) FROM sucursal
UNION ALL
SELECT 'sucursal', 'ID', 'distinct_count', count(DISTINCT "ID") + CAST(count(*) FILTER (WHERE "ID" IS NULL) > 0 AS BIGINT) FROM sucursal
UNION ALL
SELECT 'sucursal', 'Sucursal', 'null_count', count(*) FILTER (WHERE "Sucursal" IS NULL OR coalesce(isnan(TRY_CAST("Sucursal" AS DOUBLE)), false)) FROM sucursal
UNION ALL
SELECT 'sucursal', 'Sucursal', 'distinct_count', count(DISTINCT "Sucursal") + CAST(count(*) FILTER (WHERE "Sucursal" IS NULL) > 0 AS BIGINT) FROM sucursal
UNION ALL
SELECT 'sucursal', 'Direccion', 'null_count', count(*) FILTER (WHERE "Direccion" IS NULL OR coalesce(isnan(TRY_CAST("Direccion" AS DOUBLE)), false)) FROM sucursal
UNION ALL
SELECT 'sucursal', 'Direccion', 'distinct_count', count(DISTINCT "Direccion") + CAST(count(*) FILTER (WHERE "Direccion" IS NULL) > 0 AS BIGINT) FROM sucursal
UNION ALL
SELECT 'sucursal', 'Localidad', 'null_count', count(*) FILTER (WHERE "Localidad" IS NULL OR coalesce(isnan(TRY_CAST("Localidad" AS DOUBLE)), false)) FROM sucursal
UNION ALL
SELECT 'sucursal', 'Localidad', 'distinct_count', count(DISTINCT "Localidad") + CAST(count(*) FILTER (WHERE "Localidad" IS NULL) > 0 AS BIGINT) FROM sucursal
UNION ALL
SELECT 'sucursal', 'Provincia', 'null_count', count(*) FILTER (WHERE "Provincia" IS NULL OR coalesce(isnan(TRY_CAST("Provincia" AS DOUBLE)), false)) FROM sucursal
UNION ALL
SELECT 'sucursal', 'Provincia', 'distinct_count', count(DISTINCT "Provincia") + CAST(count(*) FILTER (WHERE "Provincia" IS NULL) > 0 AS BIGINT) FROM sucursal
UNION ALL
SELECT 'sucursal', 'Latitud', 'null_count', count(*) FILTER (WHERE "Latitud" IS NULL OR coalesce(isnan(TRY_CAST("Latitud" AS DOUBLE)), false)) FROM sucursal
UNION ALL
SELECT 'sucursal', 'Latitud', 'distinct_count', count(DISTINCT "Latitud") + CAST(count(*) FILTER (WHERE "Latitud" IS NULL) > 0 AS BIGINT) FROM sucursal
UNION ALL
SELECT 'sucursal', 'Longitud', 'null_count', count(*) FILTER (WHERE "Longitud" IS NULL OR coalesce(isnan(TRY_CAST("Longitud" AS DOUBLE)), false)) FROM sucursal
UNION ALL
SELECT 'sucursal', 'Longitud', 'distinct_count', count(DISTINCT "Longitud") + CAST(count(*) FILTER (WHERE "Longitud" IS NULL) > 0 AS BIGINT) FROM sucursal
UNION ALL
SELECT 'proveedor' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'row_count' AS metric, count(*) AS value FROM proveedor
UNION ALL
SELECT 'proveedor', NULL, 'column_count', 7
UNION ALL
SELECT 'proveedor', NULL, 'duplicate_groups', count(*) FILTER (WHERE copies > 1) FROM (SELECT *, count(*) AS copies FROM proveedor GROUP BY ALL)
UNION ALL
SELECT 'proveedor', NULL, 'surplus_rows', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS copies FROM proveedor GROUP BY ALL)
UNION ALL
SELECT 'proveedor', 'IDProveedor', 'null_count', count(*) FILTER (WHERE "IDProveedor" IS NULL) FROM proveedor
UNION ALL
SELECT 'proveedor', 'IDProveedor', 'distinct_count', count(DISTINCT "IDProveedor") + CAST(count(*) FILTER (WHERE "IDProveedor" IS NULL) > 0 AS BIGINT) FROM proveedor
UNION ALL
SELECT 'proveedor', 'Nombre', 'null_count', count(*) FILTER (WHERE "Nombre" IS NULL OR coalesce(isnan(TRY_CAST("Nombre" AS DOUBLE)), false)) FROM proveedor
UNION ALL
SELECT 'proveedor', 'Nombre', 'distinct_count', count(DISTINCT "Nombre") + CAST(count(*) FILTER (WHERE "Nombre" IS NULL) > 0 AS BIGINT) FROM proveedor
UNION ALL
SELECT 'proveedor', 'Address', 'null_count', count(*) FILTER (WHERE "Address" IS NULL OR coalesce(isnan(TRY_CAST("Address" AS DOUBLE)), false)) FROM proveedor
UNION ALL
SELECT 'proveedor', 'Address', 'distinct_count', count(DISTINCT "Address") + CAST(count(*) FILTER (WHERE "Address" IS NULL) > 0 AS BIGINT) FROM proveedor
UNION ALL
SELECT 'proveedor', 'City', 'null_count', count(*) FILTER (WHERE "City" IS NULL OR coalesce(isnan(TRY_CAST("City" AS DOUBLE)), false)) FROM proveedor
UNION ALL
SELECT 'proveedor', 'City', 'distinct_count', count(DISTINCT "City") + CAST(count(*) FILTER (WHERE "City" IS NULL) > 0 AS BIGINT) FROM proveedor
UNION ALL
SELECT 'proveedor', 'State', 'null_count', count(*) FILTER (WHERE "State" IS NULL OR coalesce(isnan(TRY_CAST("State" AS DOUBLE)), false)) FROM proveedor
UNION ALL
SELECT 'proveedor', 'State', 'distinct_count', count(DISTINCT "State") + CAST(count(*) FILTER (WHERE "State" IS NULL) > 0 AS BIGINT) FROM proveedor
UNION ALL
SELECT 'proveedor', 'Country', 'null_count', count(*) FILTER (WHERE "Country" IS NULL OR coalesce(isnan(TRY_CAST("Country" AS DOUBLE)), false)) FROM proveedor
UNION ALL
SELECT 'proveedor', 'Country', 'distinct_count', count(DISTINCT "Country") + CAST(count(*) FILTER (WHERE "Country" IS NULL) > 0 AS BIGINT) FROM proveedor
UNION ALL
SELECT 'proveedor', 'departamen', 'null_count', count(*) FILTER (WHERE "departamen" IS NULL OR coalesce(isnan(TRY_CAST("departamen" AS DOUBLE)), false)) FROM proveedor
UNION ALL
SELECT 'proveedor', 'departamen', 'distinct_count', count(DISTINCT "departamen") + CAST(count(*) FILTER (WHERE "departamen" IS NULL) > 0 AS BIGINT) FROM proveedor
UNION ALL
SELECT 'tiposdegasto' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'row_count' AS metric, count(*) AS value FROM tiposdegasto
UNION ALL
SELECT 'tiposdegasto', NULL, 'column_count', 3
UNION ALL
SELECT 'tiposdegasto', NULL, 'duplicate_groups', count(*) FILTER (WHERE copies > 1) FROM (SELECT *, count(*) AS copies FROM tiposdegasto GROUP BY ALL)
UNION ALL
SELECT 'tiposdegasto', NULL, 'surplus_rows', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS copies FROM tiposdegasto GROUP BY ALL)
UNION ALL
SELECT 'tiposdegasto', 'IdTipoGasto', 'null_count', count(*) FILTER (WHERE "IdTipoGasto" IS NULL) FROM tiposdegasto
UNION ALL
SELECT 'tiposdegasto', 'IdTipoGasto', 'distinct_count', count(DISTINCT "IdTipoGasto") + CAST(count(*) FILTER (WHERE "IdTipoGasto" IS NULL) > 0 AS BIGINT) FROM tiposdegasto
UNION ALL
SELECT 'tiposdegasto', 'Descripcion', 'null_count', count(*) FILTER (WHERE "Descripcion" IS NULL OR coalesce(isnan(TRY_CAST("Descripcion" AS DOUBLE)), false)) FROM tiposdegasto
UNION ALL
SELECT 'tiposdegasto', 'Descripcion', 'distinct_count', count(DISTINCT "Descripcion") + CAST(count(*) FILTER (WHERE "Descripcion" IS NULL) > 0 AS BIGINT) FROM tiposdegasto
UNION ALL
SELECT 'tiposdegasto', 'Monto_Aproximado', 'null_count', count(*) FILTER (WHERE "Monto_Aproximado" IS NULL OR coalesce(isnan(TRY_CAST("Monto_Aproximado" AS DOUBLE)), false)) FROM tiposdegasto
UNION ALL
SELECT 'tiposdegasto', 'Monto_Aproximado', 'distinct_count', count(DISTINCT "Monto_Aproximado") + CAST(count(*) FILTER (WHERE "Monto_Aproximado" IS NULL) > 0 AS BIGINT) FROM tiposdegasto
UNION ALL
SELECT 'canaldeventa' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'row_count' AS metric, count(*) AS value FROM canaldeventa
UNION ALL
SELECT 'canaldeventa', NULL, 'column_count', 2
UNION ALL
SELECT 'canaldeventa', NULL, 'duplicate_groups', count(*) FILTER (WHERE copies > 1) FROM (SELECT *, count(*) AS copies FROM canaldeventa GROUP BY ALL)
UNION ALL
SELECT 'canaldeventa', NULL, 'surplus_rows', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS copies FROM canaldeventa GROUP BY ALL)
UNION ALL
SELECT 'canaldeventa', 'CODIGO', 'null_count', count(*) FILTER (WHERE "CODIGO" IS NULL) FROM canaldeventa
UNION ALL
SELECT 'canaldeventa', 'CODIGO', 'distinct_count', count(DISTINCT "CODIGO") + CAST(count(*) FILTER (WHERE "CODIGO" IS NULL) > 0 AS BIGINT) FROM canaldeventa
UNION ALL
SELECT 'canaldeventa', 'DESCRIPCION', 'null_count', count(*) FILTER (WHERE "DESCRIPCION" IS NULL OR coalesce(isnan(TRY_CAST("DESCRIPCION" AS DOUBLE)), false)) FROM canaldeventa
UNION ALL
SELECT 'canaldeventa', 'DESCRIPCION', 'distinct_count', count(DISTINCT "DESCRIPCION") + CAST(count(*) FILTER (WHERE "DESCRIPCION" IS NULL) > 0 AS BIGINT) FROM canaldeventa
UNION ALL
SELECT 'calendario' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'row_count' AS metric, count(*) AS value FROM calendario
UNION ALL
SELECT 'calendario', NULL, 'column_count', 9
UNION ALL
SELECT 'calendario', NULL, 'duplicate_groups', count(*) FILTER (WHERE copies > 1) FROM (SELECT *, count(*) AS copies FROM calendario GROUP BY ALL)
UNION ALL
SELECT 'calendario', NULL, 'surplus_rows', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS copies FROM calendario GROUP BY ALL)
UNION ALL
SELECT 'calendario', 'IdFecha', 'null_count', count(*) FILTER (WHERE "IdFecha" IS NULL) FROM calendario
UNION ALL
SELECT 'calendario', 'IdFecha', 'distinct_count', count(DISTINCT "IdFecha") + CAST(count(*) FILTER (WHERE "IdFecha" IS NULL) > 0 AS BIGINT) FROM calendario
UNION ALL
SELECT 'calendario', 'fecha', 'null_count', count(*) FILTER (WHERE "fecha" IS NULL OR coalesce(isnan(TRY_CAST("fecha" AS DOUBLE)), false)) FROM calendario
UNION ALL
SELECT 'calendario', 'fecha', 'distinct_count', count(DISTINCT "fecha") + CAST(count(*) FILTER (WHERE "fecha" IS NULL) > 0 AS BIGINT) FROM calendario
UNION ALL
SELECT 'calendario', 'anio', 'null_count', count(*) FILTER (WHERE "anio" IS NULL OR coalesce(isnan(TRY_CAST("anio" AS DOUBLE)), false)) FROM calendario
UNION ALL
SELECT 'calendario', 'anio', 'distinct_count', count(DISTINCT "anio") + CAST(count(*) FILTER (WHERE "anio" IS NULL) > 0 AS BIGINT) FROM calendario
UNION ALL
SELECT 'calendario', 'mes', 'null_count', count(*) FILTER (WHERE "mes" IS NULL OR coalesce(isnan(TRY_CAST("mes" AS DOUBLE)), false)) FROM calendario
UNION ALL
SELECT 'calendario', 'mes', 'distinct_count', count(DISTINCT "mes") + CAST(count(*) FILTER (WHERE "mes" IS NULL) > 0 AS BIGINT) FROM calendario
UNION ALL
SELECT 'calendario', 'dia', 'null_count', count(*) FILTER (WHERE "dia" IS NULL OR coalesce(isnan(TRY_CAST("dia" AS DOUBLE)), false)) FROM calendario
UNION ALL
SELECT 'calendario', 'dia', 'distinct_count', count(DISTINCT "dia") + CAST(count(*) FILTER (WHERE "dia" IS NULL) > 0 AS BIGINT) FROM calendario
UNION ALL
SELECT 'calendario', 'trimestre', 'null_count', count(*) FILTER (WHERE "trimestre" IS NULL OR coalesce(isnan(TRY_CAST("trimestre" AS DOUBLE)), false)) FROM calendario
UNION ALL
SELECT 'calendario', 'trimestre', 'distinct_count', count(DISTINCT "trimestre") + CAST(count(*) FILTER (WHERE "trimestre" IS NULL) > 0 AS BIGINT) FROM calendario
UNION ALL
SELECT 'calendario', 'semana', 'null_count', count(*) FILTER (WHERE "semana" IS NULL OR coalesce(isnan(TRY_CAST("semana" AS DOUBLE)), false)) FROM calendario
UNION ALL
SELECT 'calendario', 'semana', 'distinct_count', count(DISTINCT "semana") + CAST(count(*) FILTER (WHERE "semana" IS NULL) > 0 AS BIGINT) FROM calendario
UNION ALL
SELECT 'calendario', 'dia_nombre', 'null_count', count(*) FILTER (WHERE "dia_nombre" IS NULL OR coalesce(isnan(TRY_CAST("dia_nombre" AS DOUBLE)), false)) FROM calendario
UNION ALL
SELECT 'calendario', 'dia_nombre', 'distinct_count', count(DISTINCT "dia_nombre") + CAST(count(*) FILTER (WHERE "dia_nombre" IS NULL) > 0 AS BIGINT) FROM calendario
UNION ALL
SELECT 'calendario', 'mes_nombre', 'null_count', count(*) FILTER (WHERE "mes_nombre" IS NULL OR coalesce(isnan(TRY_CAST("mes_nombre" AS DOUBLE)), false)) FROM calendario
UNION ALL
SELECT 'calendario', 'mes_nombre', 'distinct_count', count(DISTINCT "mes_nombre") + CAST(count(*) FILTER (WHERE "mes_nombre" IS NULL) > 0 AS BIGINT) FROM calendario
