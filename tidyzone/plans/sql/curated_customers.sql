-- Customers typed, renamed, blanks as NULL and provinces canonical.
SELECT ID AS IdCliente, CASE
    WHEN nullif(Provincia, ' ') IN ('Valle Alto ', ' Valle Alto', 'VALLE ALTO', 'Pcia. Valle Alto', 'V. Alto') THEN 'Valle Alto'
    WHEN nullif(Provincia, ' ') IN ('Costa  Serena', 'COSTA SERENA', 'Cta. Serena') THEN 'Costa Serena'
    WHEN nullif(Provincia, ' ') IN ('Sierra Grnade', 'sierra grande', 'Sierra Grande ') THEN 'Sierra Grande'
    WHEN nullif(Provincia, ' ') IN ('Llanos Del Sur', 'Llanos d/Sur') THEN 'Llanos del Sur'
    WHEN nullif(Provincia, ' ') IN ('Rio Manso', 'RIO MANSO', 'Río  Manso', 'Río Manso') THEN 'Río Manso'
    WHEN nullif(Provincia, ' ') IN ('Pto. Claro', 'Pto Claro', 'Puerto Claro ') THEN 'Puerto Claro'
    WHEN nullif(Provincia, ' ') IN ('Cap. Norte', 'CapNorte', 'Cdad. Capital Norte', 'Capital') THEN 'Capital Norte'
    ELSE nullif(Provincia, ' ') END AS Provincia,
       nullif(Nombre_y_Apellido, ' ') AS NombreCompleto, nullif(Domicilio, ' ') AS Domicilio,
       nullif(Telefono, ' ') AS Telefono, TRY_CAST(trunc(TRY_CAST(replace(trim(nullif(Edad, ' ')), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS Edad,
       nullif(Localidad, ' ') AS Localidad,
       TRY_CAST(replace(trim(nullif(X, ' ')), ',', '.') AS DOUBLE) AS Longitud,
       TRY_CAST(replace(trim(nullif(Y, ' ')), ',', '.') AS DOUBLE) AS Latitud
FROM cliente
