-- NULL keys, orphan rows and distinct orphan keys for every foreign key of the fact tables.
WITH links AS (
  SELECT 'venta' AS fact_table, 'IdCanal' AS fact_column, CAST(v.IdCanal AS VARCHAR) AS k,
         CAST(v.IdCanal IS NOT NULL AND NOT EXISTS (SELECT 1 FROM canaldeventa d WHERE d.CODIGO = v.IdCanal) AS INTEGER) AS orphan FROM venta v
  UNION ALL SELECT 'venta', 'IdCliente', CAST(v.IdCliente AS VARCHAR), CAST(v.IdCliente IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cliente d WHERE d.ID = v.IdCliente) AS INTEGER) FROM venta v
  UNION ALL SELECT 'venta', 'IdSucursal', CAST(v.IdSucursal AS VARCHAR), CAST(v.IdSucursal IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sucursal d WHERE d.ID = v.IdSucursal) AS INTEGER) FROM venta v
  UNION ALL SELECT 'venta', 'IdEmpleado', CAST(v.IdEmpleado AS VARCHAR), CAST(v.IdEmpleado IS NOT NULL AND NOT EXISTS (SELECT 1 FROM empleado d WHERE d.ID_empleado = v.IdEmpleado) AS INTEGER) FROM venta v
  UNION ALL SELECT 'venta', 'IdProducto', CAST(v.IdProducto AS VARCHAR), CAST(v.IdProducto IS NOT NULL AND NOT EXISTS (SELECT 1 FROM producto d WHERE d.ID_PRODUCTO = v.IdProducto) AS INTEGER) FROM venta v
  UNION ALL SELECT 'venta', 'Fecha', v.Fecha, CAST(v.Fecha IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendario d WHERE d.fecha = v.Fecha) AS INTEGER) FROM venta v
  UNION ALL SELECT 'compra', 'IdProducto', CAST(v.IdProducto AS VARCHAR), CAST(v.IdProducto IS NOT NULL AND NOT EXISTS (SELECT 1 FROM producto d WHERE d.ID_PRODUCTO = v.IdProducto) AS INTEGER) FROM compra v
  UNION ALL SELECT 'compra', 'IdProveedor', CAST(v.IdProveedor AS VARCHAR), CAST(v.IdProveedor IS NOT NULL AND NOT EXISTS (SELECT 1 FROM proveedor d WHERE d.IDProveedor = v.IdProveedor) AS INTEGER) FROM compra v
  UNION ALL SELECT 'compra', 'Fecha', v.Fecha, CAST(v.Fecha IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendario d WHERE d.fecha = v.Fecha) AS INTEGER) FROM compra v
  UNION ALL SELECT 'gasto', 'IdSucursal', CAST(v.IdSucursal AS VARCHAR), CAST(v.IdSucursal IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sucursal d WHERE d.ID = v.IdSucursal) AS INTEGER) FROM gasto v
  UNION ALL SELECT 'gasto', 'IdTipoGasto', CAST(v.IdTipoGasto AS VARCHAR), CAST(v.IdTipoGasto IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tiposdegasto d WHERE d.IdTipoGasto = v.IdTipoGasto) AS INTEGER) FROM gasto v
  UNION ALL SELECT 'gasto', 'Fecha', v.Fecha, CAST(v.Fecha IS NOT NULL AND NOT EXISTS (SELECT 1 FROM calendario d WHERE d.fecha = v.Fecha) AS INTEGER) FROM gasto v)
SELECT fact_table, fact_column, count(*) FILTER (WHERE k IS NULL) AS null_rows,
       count(*) FILTER (WHERE orphan = 1) AS orphan_rows, count(DISTINCT k) FILTER (WHERE orphan = 1) AS orphan_values
FROM links GROUP BY fact_table, fact_column
