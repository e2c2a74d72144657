-- Suppliers with warehouse column names and blanks as NULL.
SELECT IDProveedor AS IdProveedor, nullif(Nombre, ' ') AS Nombre, nullif(Address, ' ') AS Direccion,
       nullif(City, ' ') AS Ciudad, nullif(State, ' ') AS Provincia, nullif(Country, ' ') AS Pais,
       nullif(departamen, ' ') AS Localidad
FROM proveedor
