-- Every curated sale line with its calendar, channel, product, customer, branch and employee.
-- uses: sales, customers, products, branches, employees, calendar, channels
SELECT s.*, s.Precio * s.Cantidad AS Importe, c.Anio, c.Mes, c.Trimestre, c.DiaNombre,
       h.Descripcion AS Canal, p.Concepto, p.Tipo, k.Provincia AS ProvinciaCliente, k.Localidad AS LocalidadCliente,
       b.Sucursal, b.Provincia AS ProvinciaSucursal, e.Apellido AS ApellidoEmpleado, e.Nombre AS NombreEmpleado
FROM sales s
LEFT JOIN calendar c ON c.IdFecha = CAST(strftime(s.Fecha, '%Y%m%d') AS BIGINT)
LEFT JOIN channels h ON h.IdCanalVenta = s.IdCanal
LEFT JOIN products p ON p.IdProducto = s.IdProducto
LEFT JOIN customers k ON k.IdCliente = s.IdCliente
LEFT JOIN branches b ON b.IdSucursal = s.IdSucursal
LEFT JOIN (SELECT IdEmpleado, any_value(Apellido) AS Apellido, any_value(Nombre) AS Nombre
           FROM employees GROUP BY IdEmpleado HAVING count(*) = 1) e ON e.IdEmpleado = s.IdEmpleado
