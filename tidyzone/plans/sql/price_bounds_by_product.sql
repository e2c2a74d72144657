-- Exact price quartiles and 1.5 IQR bounds per product over all raw sale lines.
WITH v AS (SELECT IdProducto, TRY_CAST(replace(trim(Precio), ',', '.') AS DECIMAL(18,2)) AS x FROM venta),
vc AS (SELECT IdProducto, x, count(*) AS n FROM v WHERE x IS NOT NULL GROUP BY IdProducto, x),
cum AS (SELECT *, sum(n) OVER (PARTITION BY IdProducto ORDER BY x) AS c,
               sum(n) OVER (PARTITION BY IdProducto) AS t FROM vc),
q AS (SELECT IdProducto, CAST(sum(n) AS BIGINT) AS n,
             min(x) FILTER (WHERE 4 * c >= t) AS q1, min(x) FILTER (WHERE 4 * c >= 3 * t) AS q3
      FROM cum GROUP BY IdProducto)
SELECT IdProducto, n, q1, q3, CAST(q3 - q1 AS DECIMAL(18,2)) AS iqr,
       CAST(greatest(0, q1 - 1.5 * (q3 - q1)) AS DECIMAL(20,3)) AS lower,
       CAST(q3 + 1.5 * (q3 - q1) AS DECIMAL(20,3)) AS upper
FROM q
