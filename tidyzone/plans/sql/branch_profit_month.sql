-- Monthly revenue minus expenses per branch, 0 for an absent side.
-- uses: sales
WITH rev AS (SELECT IdSucursal, CAST(date_trunc('month', Fecha) AS DATE) AS month,
                    CAST(sum(Precio * Cantidad) AS DECIMAL(38,2)) AS revenue
             FROM sales WHERE Fecha IS NOT NULL AND Precio IS NOT NULL AND Cantidad IS NOT NULL AND IdSucursal IS NOT NULL GROUP BY IdSucursal, month),
g AS (SELECT IdSucursal,
             CASE WHEN regexp_full_match(trim(Fecha), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(Fecha) AS DATE) END AS Fecha,
             TRY_CAST(replace(trim(Monto), ',', '.') AS DECIMAL(18,2)) AS Monto
      FROM (SELECT DISTINCT * FROM gasto)),
exp AS (SELECT IdSucursal, CAST(date_trunc('month', Fecha) AS DATE) AS month, CAST(sum(Monto) AS DECIMAL(38,2)) AS expenses
        FROM g WHERE IdSucursal IS NOT NULL AND Fecha IS NOT NULL AND Monto IS NOT NULL GROUP BY IdSucursal, month)
SELECT coalesce(r.IdSucursal, e.IdSucursal) AS IdSucursal, coalesce(r.month, e.month) AS month,
       coalesce(r.revenue, 0)::DECIMAL(38,2) AS revenue, coalesce(e.expenses, 0)::DECIMAL(38,2) AS expenses,
       (coalesce(r.revenue, 0) - coalesce(e.expenses, 0))::DECIMAL(38,2) AS profit
FROM rev r FULL JOIN exp e ON r.IdSucursal = e.IdSucursal AND r.month = e.month
