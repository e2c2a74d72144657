-- Average expense per type and year against the type's approximate amount.
WITH g AS (SELECT IdTipoGasto,
                  CASE WHEN regexp_full_match(trim(Fecha), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(Fecha) AS DATE) END AS Fecha,
                  TRY_CAST(replace(trim(Monto), ',', '.') AS DECIMAL(18,2)) AS Monto
           FROM (SELECT DISTINCT * FROM gasto)),
per AS (SELECT IdTipoGasto, year(Fecha) AS year, count(*) AS expenses, avg(Monto) AS avg_monto
        FROM g WHERE IdTipoGasto IS NOT NULL AND Fecha IS NOT NULL AND Monto IS NOT NULL GROUP BY IdTipoGasto, year),
t AS (SELECT IdTipoGasto, Descripcion,
             TRY_CAST(trunc(TRY_CAST(replace(trim(Monto_Aproximado), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS MontoAproximado
      FROM tiposdegasto)
SELECT p.IdTipoGasto, CAST(p.year AS INTEGER) AS year, t.Descripcion, t.MontoAproximado, p.expenses,
       CAST(p.avg_monto AS DOUBLE) AS avg_monto,
       CASE WHEN t.MontoAproximado IS NULL OR t.MontoAproximado = 0 THEN NULL
            ELSE CAST(p.avg_monto AS DOUBLE) / t.MontoAproximado END AS ratio
FROM per p LEFT JOIN t ON p.IdTipoGasto = t.IdTipoGasto
