-- Customer rows without the column that holds no value.
SELECT ID, Provincia, Nombre_y_Apellido, Domicilio, Telefono, Edad, Localidad, X, Y FROM cliente
