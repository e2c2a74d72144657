-- Branches with commas in the coordinate columns turned into dots.
SELECT ID, Sucursal, Direccion, Localidad, Provincia, replace(Latitud, ',', '.') AS Latitud, replace(Longitud, ',', '.') AS Longitud
FROM sucursal
