-- Distinct expense rows per expense type, NULL included.
SELECT IdTipoGasto, count(*) AS row_count FROM (SELECT DISTINCT * FROM gasto) GROUP BY IdTipoGasto
