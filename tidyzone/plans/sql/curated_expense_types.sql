-- Expense types with the typical amount as an integer.
SELECT IdTipoGasto, Descripcion, TRY_CAST(trunc(TRY_CAST(replace(trim(Monto_Aproximado), ',', '.') AS DECIMAL(38,10))) AS INTEGER) AS MontoAproximado FROM tiposdegasto
