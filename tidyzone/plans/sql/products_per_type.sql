-- Products per curated type (a single space is no type).
SELECT nullif(Tipo, ' ') AS Tipo, count(*) AS products FROM producto GROUP BY nullif(Tipo, ' ')
