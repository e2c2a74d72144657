-- Each located customer's nearest branch by great-circle distance (radius 6371 km).
WITH c AS (
  SELECT ID AS IdCliente,
         TRY_CAST(replace(trim(nullif(Y, ' ')), ',', '.') AS DOUBLE) AS lat,
         TRY_CAST(replace(trim(nullif(X, ' ')), ',', '.') AS DOUBLE) AS lon
  FROM cliente),
b AS (
  SELECT ID AS IdSucursal,
         TRY_CAST(replace(trim(Latitud), ',', '.') AS DOUBLE) AS lat,
         TRY_CAST(replace(trim(Longitud), ',', '.') AS DOUBLE) AS lon
  FROM sucursal),
d AS (
  SELECT c.IdCliente, b.IdSucursal,
         2 * 6371.0 * asin(sqrt(least(1.0,
             pow(sin((radians(b.lat) - radians(c.lat)) / 2), 2)
             + cos(radians(c.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(c.lon)) / 2), 2)))) AS distance_km
  FROM c, b
  WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL AND NOT (c.lat = 0 AND c.lon = 0)
    AND b.lat IS NOT NULL AND b.lon IS NOT NULL)
SELECT IdCliente, IdSucursal, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY IdCliente ORDER BY distance_km, IdSucursal) AS r FROM d)
WHERE r = 1
