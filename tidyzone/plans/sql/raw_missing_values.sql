-- Missing values (NULL, or text reading as NaN) per raw column with any, and their share.
WITH counts AS (
SELECT 'venta' AS table_name, 'IdVenta' AS column_name, count(*) FILTER (WHERE "IdVenta" IS NULL) AS m, count(*) AS r FROM venta
UNION ALL
SELECT 'venta' AS table_name, 'Fecha' AS column_name, count(*) FILTER (WHERE "Fecha" IS NULL OR coalesce(isnan(TRY_CAST("Fecha" AS DOUBLE)), false)) AS m, count(*) AS r FROM venta
UNION ALL
SELECT 'venta' AS table_name, 'Fecha_Entrega' AS column_name, count(*) FILTER (WHERE "Fecha_Entrega" IS NULL OR coalesce(isnan(TRY_CAST("Fecha_Entrega" AS DOUBLE)), false)) AS m, count(*) AS r FROM venta
UNION ALL
SELECT 'venta' AS table_name, 'IdCanal' AS column_name, count(*) FILTER (WHERE "IdCanal" IS NULL) AS m, count(*) AS r FROM venta
UNION ALL
SELECT 'venta' AS table_name, 'IdCliente' AS column_name, count(*) FILTER (WHERE "IdCliente" IS NULL) AS m, count(*) AS r FROM venta
UNION ALL
SELECT 'venta' AS table_name, 'IdSucursal' AS column_name, count(*) FILTER (WHERE "IdSucursal" IS NULL) AS m, count(*) AS r FROM venta
UNION ALL
SELECT 'venta' AS table_name, 'IdEmpleado' AS column_name, count(*) FILTER (WHERE "IdEmpleado" IS NULL) AS m, count(*) AS r FROM venta
UNION ALL
SELECT 'venta' AS table_name, 'IdProducto' AS column_name, count(*) FILTER (WHERE "IdProducto" IS NULL) AS m, count(*) AS r FROM venta
UNION ALL
SELECT 'venta' AS table_name, 'Precio' AS column_name, count(*) FILTER (WHERE "Precio" IS NULL OR coalesce(isnan(TRY_CAST("Precio" AS DOUBLE)), false)) AS m, count(*) AS r FROM venta
UNION ALL
SELECT 'venta' AS table_name, 'Cantidad' AS column_name, count(*) FILTER (WHERE "Cantidad" IS NULL OR coalesce(isnan(TRY_CAST("Cantidad" AS DOUBLE)), false)) AS m, count(*) AS r FROM venta
UNION ALL
SELECT 'compra' AS table_name, 'IdCompra' AS column_name, count(*) FILTER (WHERE "IdCompra" IS NULL) AS m, count(*) AS r FROM compra
UNION ALL
SELECT 'compra' AS table_name, 'Fecha' AS column_name, count(*) FILTER (WHERE "Fecha" IS NULL OR coalesce(isnan(TRY_CAST("Fecha" AS DOUBLE)), false)) AS m, count(*) AS r FROM compra
UNION ALL
SELECT 'compra' AS table_name, 'IdProducto' AS column_name, count(*) FILTER (WHERE "IdProducto" IS NULL) AS m, count(*) AS r FROM compra
UNION ALL
SELECT 'compra' AS table_name, 'Cantidad' AS column_name, count(*) FILTER (WHERE "Cantidad" IS NULL OR coalesce(isnan(TRY_CAST("Cantidad" AS DOUBLE)), false)) AS m, count(*) AS r FROM compra
UNION ALL
SELECT 'compra' AS table_name, 'Precio' AS column_name, count(*) FILTER (WHERE "Precio" IS NULL OR coalesce(isnan(TRY_CAST("Precio" AS DOUBLE)), false)) AS m, count(*) AS r FROM compra
UNION ALL
SELECT 'compra' AS table_name, 'IdProveedor' AS column_name, count(*) FILTER (WHERE "IdProveedor" IS NULL) AS m, count(*) AS r FROM compra
UNION ALL
SELECT 'gasto' AS table_name, 'IdGasto' AS column_name, count(*) FILTER (WHERE "IdGasto" IS NULL) AS m, count(*) AS r FROM gasto
UNION ALL
SELECT 'gasto' AS table_name, 'IdSucursal' AS column_name, count(*) FILTER (WHERE "IdSucursal" IS NULL) AS m, count(*) AS r FROM gasto
UNION ALL
SELECT 'gasto' AS table_name, 'IdTipoGasto' AS column_name, count(*) FILTER (WHERE "IdTipoGasto" IS NULL) AS m, count(*) AS r FROM gasto
UNION ALL
SELECT 'gasto' AS table_name, 'Fecha' AS column_name, count(*) FILTER (WHERE "Fecha" IS NULL OR coalesce(isnan(TRY_CAST("Fecha" AS DOUBLE)), false)) AS m, count(*) AS r FROM gasto
UNION ALL
SELECT 'gasto' AS table_name, 'Monto' AS column_name, count(*) FILTER (WHERE "Monto" IS NULL OR coalesce(isnan(TRY_CAST("Monto" AS DOUBLE)), false)) AS m, count(*) AS r FROM gasto
UNION ALL
SELECT 'cliente' AS table_name, 'ID' AS column_name, count(*) FILTER (WHERE "ID" IS NULL) AS m, count(*) AS r FROM cliente
UNION ALL
SELECT 'cliente' AS table_name, 'Provincia' AS column_name, count(*) FILTER (WHERE "Provincia" IS NULL OR coalesce(isnan(TRY_CAST("Provincia" AS DOUBLE)), false)) AS m, count(*) AS r FROM cliente
UNION ALL
SELECT 'cliente' AS table_name, 'Nombre_y_Apellido' AS column_name, count(*) FILTER (WHERE "Nombre_y_Apellido" IS NULL OR coalesce(isnan(TRY_CAST("Nombre_y_Apellido" AS DOUBLE)), false)) AS m, count(*) AS r FROM cliente
UNION ALL
SELECT 'cliente' AS table_name, 'Domicilio' AS column_name, count(*) FILTER (WHERE "Domicilio" IS NULL OR coalesce(isnan(TRY_CAST("Domicilio" AS DOUBLE)), false)) AS m, count(*) AS r FROM cliente
UNION ALL
SELECT 'cliente' AS table_name, 'Telefono' AS column_name, count(*) FILTER (WHERE "Telefono" IS NULL OR coalesce(isnan(TRY_CAST("Telefono" AS DOUBLE)), false)) AS m, count(*) AS r FROM cliente
UNION ALL
SELECT 'cliente' AS table_name, 'Edad' AS column_name, count(*) FILTER (WHERE "Edad" IS NULL OR coalesce(isnan(TRY_CAST("Edad" AS DOUBLE)), false)) AS m, count(*) AS r FROM cliente
UNION ALL
SELECT 'cliente' AS table_name, 'Localidad' AS column_name, count(*) FILTER (WHERE "Localidad" IS NULL OR coalesce(isnan(TRY_CAST("Localidad" AS DOUBLE)), false)) AS m, count(*) AS r FROM cliente
UNION ALL
SELECT 'cliente' AS table_name, 'X' AS column_name, count(*) FILTER (WHERE "X" IS NULL OR coalesce(isnan(TRY_CAST("X" AS DOUBLE)), false)) AS m, count(*) AS r FROM cliente
UNION ALL
SELECT 'cliente' AS table_name, 'Y' AS column_name, count(*) FILTER (WHERE "Y" IS NULL OR coalesce(isnan(TRY_CAST("Y" AS DOUBLE)), false)) AS m, count(*) AS r FROM cliente
UNION ALL
SELECT 'cliente' AS table_name, 'col10' AS column_name, count(*) FILTER (WHERE "col10" IS NULL OR coalesce(isnan(TRY_CAST("col10" AS DOUBLE)), false)) AS m, count(*) AS r FROM cliente
UNION ALL
SELECT 'producto' AS table_name, 'ID_PRODUCTO' AS column_name, count(*) FILTER (WHERE "ID_PRODUCTO" IS NULL) AS m, count(*) AS r FROM producto
UNION ALL
SELECT 'producto' AS table_name, 'Concepto' AS column_name, count(*) FILTER (WHERE "Concepto" IS NULL OR coalesce(isnan(TRY_CAST("Concepto" AS DOUBLE)), false)) AS m, count(*) AS r FROM producto
UNION ALL
SELECT 'producto' AS table_name, 'Tipo' AS column_name, count(*) FILTER (WHERE "Tipo" IS NULL OR coalesce(isnan(TRY_CAST("Tipo" AS DOUBLE)), false)) AS m, count(*) AS r FROM producto
UNION ALL
SELECT 'producto' AS table_name, 'Precio' AS column_name, count(*) FILTER (WHERE "Precio" IS NULL OR coalesce(isnan(TRY_CAST("Precio" AS DOUBLE)), false)) AS m, count(*) AS r FROM producto
UNION ALL
SELECT 'empleado' AS table_name, 'ID_empleado' AS column_name, count(*) FILTER (WHERE "ID_empleado" IS NULL) AS m, count(*) AS r FROM empleado
UNION ALL
SELECT 'empleado' AS table_name, 'Apellido' AS column_name, count(*) FILTER (WHERE "Apellido" IS NULL OR coalesce(isnan(TRY_CAST("Apellido" AS DOUBLE)), false)) AS m, count(*) AS r FROM empleado
UNION ALL
SELECT 'empleado' AS table_name, 'Nombre' AS column_name, count(*) FILTER (WHERE "Nombre" IS NULL OR coalesce(isnan(TRY_CAST("Nombre" AS DOUBLE)), false)) AS m, count(*) AS r FROM empleado
UNION ALL
SELECT 'empleado' AS table_name, 'Sucursal' AS column_name, count(*) FILTER (WHERE "Sucursal" IS NULL OR coalesce(isnan(TRY_CAST("Sucursal" AS DOUBLE)), false)) AS m, count(*) AS r FROM empleado
UNION ALL
SELECT 'empleado' AS table_name, 'Sector' AS column_name, count(*) FILTER (WHERE "Sector" IS NULL OR coalesce(isnan(TRY_CAST("Sector" AS DOUBLE)), false)) AS m, count(*) AS r FROM empleado
UNION ALL
SELECT 'empleado' AS table_name, 'Cargo' AS column_name, count(*) FILTER (WHERE "Cargo" IS NULL OR coalesce(isnan(TRY_CAST("Cargo" AS DOUBLE)), false)) AS m, count(*) AS r FROM empleado
UNION ALL
SELECT 'empleado' AS table_name, 'Salario' AS column_name, count(*) FILTER (WHERE "Salario" IS NULL OR coalesce(isnan(TRY_CAST("Salario" AS DOUBLE)), false)) AS m, count(*) AS r FROM empleado
UNION ALL
SELECT 'sucursal' AS table_name, 'ID' AS column_name, count(*) FILTER (WHERE "ID" IS NULL) AS m, count(*) AS r FROM sucursal
UNION ALL
SELECT 'sucursal' AS table_name, 'Sucursal' AS column_name, count(*) FILTER (WHERE "Sucursal" IS NULL OR coalesce(isnan(TRY_CAST("Sucursal" AS DOUBLE)), false)) AS m, count(*) AS r FROM sucursal
UNION ALL
SELECT 'sucursal' AS table_name, 'Direccion' AS column_name, count(*) FILTER (WHERE "Direccion" IS NULL OR coalesce(isnan(TRY_CAST("Direccion" AS DOUBLE)), false)) AS m, count(*) AS r FROM sucursal
UNION ALL
SELECT 'sucursal' AS table_name, 'Localidad' AS column_name, count(*) FILTER (WHERE "Localidad" IS NULL OR coalesce(isnan(TRY_CAST("Localidad" AS DOUBLE)), false)) AS m, count(*) AS r FROM sucursal
UNION ALL
SELECT 'sucursal' AS table_name, 'Provincia' AS column_name, count(*) FILTER (WHERE "Provincia" IS NULL OR coalesce(isnan(TRY_CAST("Provincia" AS DOUBLE)), false)) AS m, count(*) AS r FROM sucursal
UNION ALL
SELECT 'sucursal' AS table_name, 'Latitud' AS column_name, count(*) FILTER (WHERE "Latitud" IS NULL OR coalesce(isnan(TRY_CAST("Latitud" AS DOUBLE)), false)) AS m, count(*) AS r FROM sucursal
UNION ALL
SELECT 'sucursal' AS table_name, 'Longitud' AS column_name, count(*) FILTER (WHERE "Longitud" IS NULL OR coalesce(isnan(TRY_CAST("Longitud" AS DOUBLE)), false)) AS m, count(*) AS r FROM sucursal
UNION ALL
SELECT 'proveedor' AS table_name, 'IDProveedor' AS column_name, count(*) FILTER (WHERE "IDProveedor" IS NULL) AS m, count(*) AS r FROM proveedor
UNION ALL
SELECT 'proveedor' AS table_name, 'Nombre' AS column_name, count(*) FILTER (WHERE "Nombre" IS NULL OR coalesce(isnan(TRY_CAST("Nombre" AS DOUBLE)), false)) AS m, count(*) AS r FROM proveedor
UNION ALL
SELECT 'proveedor' AS table_name, 'Address' AS column_name, count(*) FILTER (WHERE "Address" IS NULL OR coalesce(isnan(TRY_CAST("Address" AS DOUBLE)), false)) AS m, count(*) AS r FROM proveedor
UNION ALL
SELECT 'proveedor' AS table_name, 'City' AS column_name, count(*) FILTER (WHERE "City" IS NULL OR coalesce(isnan(TRY_CAST("City" AS DOUBLE)), false)) AS m, count(*) AS r FROM proveedor
UNION ALL
SELECT 'proveedor' AS table_name, 'State' AS column_name, count(*) FILTER (WHERE "State" IS NULL OR coalesce(isnan(TRY_CAST("State" AS DOUBLE)), false)) AS m, count(*) AS r FROM proveedor
UNION ALL
SELECT 'proveedor' AS table_name, 'Country' AS column_name, count(*) FILTER (WHERE "Country" IS NULL OR coalesce(isnan(TRY_CAST("Country" AS DOUBLE)), false)) AS m, count(*) AS r FROM proveedor
UNION ALL
SELECT 'proveedor' AS table_name, 'departamen' AS column_name, count(*) FILTER (WHERE "departamen" IS NULL OR coalesce(isnan(TRY_CAST("departamen" AS DOUBLE)), false)) AS m, count(*) AS r FROM proveedor
UNION ALL
SELECT 'tiposdegasto' AS table_name, 'IdTipoGasto' AS column_name, count(*) FILTER (WHERE "IdTipoGasto" IS NULL) AS m, count(*) AS r FROM tiposdegasto
UNION ALL
SELECT 'tiposdegasto' AS table_name, 'Descripcion' AS column_name, count(*) FILTER (WHERE "Descripcion" IS NULL OR coalesce(isnan(TRY_CAST("Descripcion" AS DOUBLE)), false)) AS m, count(*) AS r FROM tiposdegasto
UNION ALL
SELECT 'tiposdegasto' AS table_name, 'Monto_Aproximado' AS column_name, count(*) FILTER (WHERE "Monto_Aproximado" IS NULL OR coalesce(isnan(TRY_CAST("Monto_Aproximado" AS DOUBLE)), false)) AS m, count(*) AS r FROM tiposdegasto
UNION ALL
SELECT 'canaldeventa' AS table_name, 'CODIGO' AS column_name, count(*) FILTER (WHERE "CODIGO" IS NULL) AS m, count(*) AS r FROM canaldeventa
UNION ALL
SELECT 'canaldeventa' AS table_name, 'DESCRIPCION' AS column_name, count(*) FILTER (WHERE "DESCRIPCION" IS NULL OR coalesce(isnan(TRY_CAST("DESCRIPCION" AS DOUBLE)), false)) AS m, count(*) AS r FROM canaldeventa
UNION ALL
SELECT 'calendario' AS table_name, 'IdFecha' AS column_name, count(*) FILTER (WHERE "IdFecha" IS NULL) AS m, count(*) AS r FROM calendario
UNION ALL
SELECT 'calendario' AS table_name, 'fecha' AS column_name, count(*) FILTER (WHERE "fecha" IS NULL OR coalesce(isnan(TRY_CAST("fecha" AS DOUBLE)), false)) AS m, count(*) AS r FROM calendario
UNION ALL
SELECT 'calendario' AS table_name, 'anio' AS column_name, count(*) FILTER (WHERE "anio" IS NULL OR coalesce(isnan(TRY_CAST("anio" AS DOUBLE)), false)) AS m, count(*) AS r FROM calendario
UNION ALL
SELECT 'calendario' AS table_name, 'mes' AS column_name, count(*) FILTER (WHERE "mes" IS NULL OR coalesce(isnan(TRY_CAST("mes" AS DOUBLE)), false)) AS m, count(*) AS r FROM calendario
UNION ALL
SELECT 'calendario' AS table_name, 'dia' AS column_name, count(*) FILTER (WHERE "dia" IS NULL OR coalesce(isnan(TRY_CAST("dia" AS DOUBLE)), false)) AS m, count(*) AS r FROM calendario
UNION ALL
SELECT 'calendario' AS table_name, 'trimestre' AS column_name, count(*) FILTER (WHERE "trimestre" IS NULL OR coalesce(isnan(TRY_CAST("trimestre" AS DOUBLE)), false)) AS m, count(*) AS r FROM calendario
UNION ALL
SELECT 'calendario' AS table_name, 'semana' AS column_name, count(*) FILTER (WHERE "semana" IS NULL OR coalesce(isnan(TRY_CAST("semana" AS DOUBLE)), false)) AS m, count(*) AS r FROM calendario
UNION ALL
SELECT 'calendario' AS table_name, 'dia_nombre' AS column_name, count(*) FILTER (WHERE "dia_nombre" IS NULL OR coalesce(isnan(TRY_CAST("dia_nombre" AS DOUBLE)), false)) AS m, count(*) AS r FROM calendario
UNION ALL
SELECT 'calendario' AS table_name, 'mes_nombre' AS column_name, count(*) FILTER (WHERE "mes_nombre" IS NULL OR coalesce(isnan(TRY_CAST("mes_nombre" AS DOUBLE)), false)) AS m, count(*) AS r FROM calendario)
SELECT table_name, column_name, m AS missing_count,
       CAST(CAST((2 * 10000 * CAST(m AS HUGEINT) + r) // (2 * r) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(5,2)) AS missing_pct
FROM counts WHERE m > 0
