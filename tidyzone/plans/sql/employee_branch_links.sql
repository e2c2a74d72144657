-- Branch names in the employee list linked to branch ids by space-less, lower-case equality.
WITH t AS (SELECT Sucursal AS branch_text, count(*) AS employees FROM empleado GROUP BY Sucursal),
k AS (SELECT lower(replace(Sucursal, ' ', '')) AS key, count(*) AS matches, min(ID) AS id, min(Sucursal) AS name
      FROM sucursal WHERE Sucursal IS NOT NULL GROUP BY key)
SELECT t.branch_text, CASE WHEN k.matches = 1 THEN k.id END AS IdSucursal,
       coalesce(k.matches = 1 AND t.branch_text = k.name, false) AS exact_match, t.employees
FROM t LEFT JOIN k ON lower(replace(t.branch_text, ' ', '')) = k.key
