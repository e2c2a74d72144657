-- Outlier counts for each profiled (table, value, segment) pair, exact quartiles, floor 0.
WITH longv AS (
  SELECT 'producto' AS table_name, 'Precio' AS value_column, CAST(Tipo AS VARCHAR) AS segment,
         TRY_CAST(replace(trim(Precio), ',', '.') AS DECIMAL(28,6)) AS x FROM producto
  UNION ALL SELECT 'empleado', 'Salario', CAST(Cargo AS VARCHAR), TRY_CAST(replace(trim(Salario), ',', '.') AS DECIMAL(28,6)) FROM empleado
  UNION ALL SELECT 'gasto', 'Monto', CAST(IdTipoGasto AS VARCHAR), TRY_CAST(replace(trim(Monto), ',', '.') AS DECIMAL(28,6)) FROM gasto
  UNION ALL SELECT 'venta', 'Precio', CAST(IdProducto AS VARCHAR), TRY_CAST(replace(trim(Precio), ',', '.') AS DECIMAL(28,6)) FROM venta
  UNION ALL SELECT 'venta', 'Cantidad', CAST(IdProducto AS VARCHAR), TRY_CAST(replace(trim(Cantidad), ',', '.') AS DECIMAL(28,6)) FROM venta),
vc AS (SELECT table_name, value_column, segment, x, count(*) AS n FROM longv WHERE x IS NOT NULL
       GROUP BY table_name, value_column, segment, x),
cum AS (SELECT *, sum(n) OVER (PARTITION BY table_name, value_column, segment ORDER BY x) AS c,
               sum(n) OVER (PARTITION BY table_name, value_column, segment) AS t FROM vc),
q AS (SELECT table_name, value_column, segment, min(x) FILTER (WHERE 4 * c >= t) AS q1,
             min(x) FILTER (WHERE 4 * c >= 3 * t) AS q3
      FROM cum GROUP BY table_name, value_column, segment)
SELECT vc.table_name, vc.value_column, vc.segment, CAST(sum(vc.n) AS BIGINT) AS n,
       CAST(coalesce(sum(vc.n) FILTER (WHERE vc.x < greatest(0, q.q1 - 1.5 * (q.q3 - q.q1))
                                   OR vc.x > q.q3 + 1.5 * (q.q3 - q.q1)), 0) AS BIGINT) AS outliers
FROM vc JOIN q ON vc.table_name = q.table_name AND vc.value_column = q.value_column
             AND vc.segment IS NOT DISTINCT FROM q.segment
GROUP BY vc.table_name, vc.value_column, vc.segment
