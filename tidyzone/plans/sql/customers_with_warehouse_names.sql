-- Customer rows with the ordered renames applied.
SELECT ID AS IdCliente, Provincia, Nombre_y_Apellido AS NombreCompleto, Domicilio, Telefono, Edad, Localidad, X AS Longitud, Y AS Latitud, col10 FROM cliente
