-- Groups of equal whole rows and surplus copies per raw table (NULLs equal).
SELECT 'venta' AS table_name, count(*) FILTER (WHERE c > 1) AS duplicate_groups, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT *, count(*) AS c FROM venta GROUP BY ALL)
UNION ALL
SELECT 'compra' AS table_name, count(*) FILTER (WHERE c > 1) AS duplicate_groups, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT *, count(*) AS c FROM compra GROUP BY ALL)
UNION ALL
SELECT 'gasto' AS table_name, count(*) FILTER (WHERE c > 1) AS duplicate_groups, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT *, count(*) AS c FROM gasto GROUP BY ALL)
UNION ALL
SELECT 'cliente' AS table_name, count(*) FILTER (WHERE c > 1) AS duplicate_groups, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT *, count(*) AS c FROM cliente GROUP BY ALL)
UNION ALL
SELECT 'producto' AS table_name, count(*) FILTER (WHERE c > 1) AS duplicate_groups, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT *, count(*) AS c FROM producto GROUP BY ALL)
UNION ALL
SELECT 'empleado' AS table_name, count(*) FILTER (WHERE c > 1) AS duplicate_groups, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT *, count(*) AS c FROM empleado GROUP BY ALL)
UNION ALL
SELECT 'sucursal' AS table_name, count(*) FILTER (WHERE c > 1) AS duplicate_groups, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT *, count(*) AS c FROM sucursal GROUP BY ALL)
UNION ALL
SELECT 'proveedor' AS table_name, count(*) FILTER (WHERE c > 1) AS duplicate_groups, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT *, count(*) AS c FROM proveedor GROUP BY ALL)
UNION ALL
SELECT 'tiposdegasto' AS table_name, count(*) FILTER (WHERE c > 1) AS duplicate_groups, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT *, count(*) AS c FROM tiposdegasto GROUP BY ALL)
UNION ALL
SELECT 'canaldeventa' AS table_name, count(*) FILTER (WHERE c > 1) AS duplicate_groups, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT *, count(*) AS c FROM canaldeventa GROUP BY ALL)
UNION ALL
SELECT 'calendario' AS table_name, count(*) FILTER (WHERE c > 1) AS duplicate_groups, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS surplus_rows
FROM (SELECT *, count(*) AS c FROM calendario GROUP BY ALL)
