-- Typed calendar with warehouse column names.
SELECT IdFecha, CASE WHEN regexp_full_match(trim(fecha), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(fecha) AS DATE) END AS Fecha, TRY_CAST(trunc(TRY_CAST(replace(trim(anio), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS Anio, TRY_CAST(trunc(TRY_CAST(replace(trim(mes), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS Mes, TRY_CAST(trunc(TRY_CAST(replace(trim(dia), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS Dia,
       TRY_CAST(trunc(TRY_CAST(replace(trim(trimestre), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS Trimestre, TRY_CAST(trunc(TRY_CAST(replace(trim(semana), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS Semana, dia_nombre AS DiaNombre, mes_nombre AS MesNombre
FROM calendario
