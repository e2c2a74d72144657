-- Rows of each warehouse table: distinct rows for deduplicated tables.
SELECT 'calendario' AS table_name, count(*) AS row_count FROM calendario
UNION ALL
SELECT 'canal_venta' AS table_name, count(*) AS row_count FROM canaldeventa
UNION ALL
SELECT 'cliente' AS table_name, count(*) AS row_count FROM cliente
UNION ALL
SELECT 'compra' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT * FROM compra)
UNION ALL
SELECT 'empleado' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT * FROM empleado)
UNION ALL
SELECT 'gasto' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT * FROM gasto)
UNION ALL
SELECT 'producto' AS table_name, count(*) AS row_count FROM producto
UNION ALL
SELECT 'proveedor' AS table_name, count(*) AS row_count FROM proveedor
UNION ALL
SELECT 'sucursal' AS table_name, count(*) AS row_count FROM sucursal
UNION ALL
SELECT 'tipo_gasto' AS table_name, count(*) AS row_count FROM tiposdegasto
UNION ALL
SELECT 'venta' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT * FROM venta)
