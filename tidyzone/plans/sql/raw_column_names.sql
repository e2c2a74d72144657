-- Ordered column names of each raw table.
SELECT table_name, CAST(column_index AS INTEGER) AS position, column_name FROM duckdb_columns()
WHERE table_name IN ('venta', 'compra', 'gasto', 'cliente', 'producto', 'empleado', 'sucursal', 'proveedor',
                     'tiposdegasto', 'canaldeventa', 'calendario')
