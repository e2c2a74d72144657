-- Each customer record with the smallest id of the records linked to it through shared
-- trimmed phones or shared (street, locality) pairs, directly or through other records.
WITH RECURSIVE c AS (
  SELECT ID,
         nullif(trim(Telefono), '') AS phone,
         CASE WHEN nullif(lower(trim(Domicilio)), '') IS NOT NULL AND Localidad IS NOT NULL
              THEN lower(trim(Domicilio)) || chr(1) || lower(trim(Localidad)) END AS addr
  FROM cliente),
k AS (SELECT ID, 'p:' || phone AS key FROM c WHERE phone IS NOT NULL
      UNION ALL
      SELECT ID, 'a:' || addr FROM c WHERE addr IS NOT NULL),
a AS (SELECT key, min(ID) AS anchor FROM k GROUP BY key),
e AS (SELECT k.ID AS src, a.anchor AS dst FROM k JOIN a ON k.key = a.key WHERE k.ID <> a.anchor
      UNION
      SELECT a.anchor, k.ID FROM k JOIN a ON k.key = a.key WHERE k.ID <> a.anchor),
r(node, label) AS (
  SELECT ID, ID FROM cliente
  UNION
  SELECT e.dst, r.label FROM r JOIN e ON r.node = e.src)
SELECT node AS ID, min(label) AS group_id FROM r GROUP BY node
