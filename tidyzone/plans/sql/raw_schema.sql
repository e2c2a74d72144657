-- Type and nullability of every raw column.
SELECT table_name, CAST(column_index AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                      WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS data_type,
       is_nullable AS nullable
FROM duckdb_columns()
WHERE table_name IN ('venta', 'compra', 'gasto', 'cliente', 'producto', 'empleado', 'sucursal', 'proveedor',
                     'tiposdegasto', 'canaldeventa', 'calendario')
