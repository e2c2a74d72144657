-- Customer rows with single-space values as NULL.
SELECT ID, nullif(Provincia, ' ') AS Provincia, nullif(Nombre_y_Apellido, ' ') AS Nombre_y_Apellido,
       nullif(Domicilio, ' ') AS Domicilio, nullif(Telefono, ' ') AS Telefono, nullif(Edad, ' ') AS Edad,
       nullif(Localidad, ' ') AS Localidad, nullif(X, ' ') AS X, nullif(Y, ' ') AS Y, nullif(col10, ' ') AS col10
FROM cliente
