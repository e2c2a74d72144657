-- Distinct employee rows, typed salary, names copied unchanged.
SELECT ID_empleado AS IdEmpleado, Apellido, Nombre, Sucursal, Sector, Cargo, TRY_CAST(replace(trim(Salario), ',', '.') AS DECIMAL(18,2)) AS Salario
FROM (SELECT DISTINCT * FROM empleado)
