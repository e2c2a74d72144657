-- Distinct branch expenses, typed; refunds and extremes kept.
SELECT IdGasto, IdSucursal, IdTipoGasto, CASE WHEN regexp_full_match(trim(Fecha), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(Fecha) AS DATE) END AS Fecha, TRY_CAST(replace(trim(Monto), ',', '.') AS DECIMAL(18,2)) AS Monto
FROM (SELECT DISTINCT * FROM gasto)
