-- Distinct sale lines with a flag for quantities outside the product's 1.5 IQR bounds (no floor).
WITH d AS (SELECT DISTINCT * FROM venta),
v AS (SELECT IdVenta, IdProducto,
             TRY_CAST(trunc(TRY_CAST(replace(trim(Cantidad), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS Cantidad FROM d),
vc AS (SELECT IdProducto, Cantidad AS x, count(*) AS n FROM v WHERE Cantidad IS NOT NULL GROUP BY IdProducto, Cantidad),
cum AS (SELECT *, sum(n) OVER (PARTITION BY IdProducto ORDER BY x) AS c,
               sum(n) OVER (PARTITION BY IdProducto) AS t FROM vc),
q AS (SELECT IdProducto, min(x) FILTER (WHERE 4 * c >= t) AS q1, min(x) FILTER (WHERE 4 * c >= 3 * t) AS q3
      FROM cum GROUP BY IdProducto)
SELECT v.IdVenta, v.IdProducto, v.Cantidad,
       coalesce(v.Cantidad < q.q1 - 1.5 * (q.q3 - q.q1) OR v.Cantidad > q.q3 + 1.5 * (q.q3 - q.q1), false) AS is_outlier
FROM v LEFT JOIN q ON v.IdProducto IS NOT DISTINCT FROM q.IdProducto
