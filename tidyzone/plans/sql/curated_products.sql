-- Products with blanks as NULL and a typed price.
SELECT ID_PRODUCTO AS IdProducto, nullif(Concepto, ' ') AS Concepto, nullif(Tipo, ' ') AS Tipo,
       TRY_CAST(replace(trim(nullif(Precio, ' ')), ',', '.') AS DECIMAL(18,2)) AS Precio
FROM producto
