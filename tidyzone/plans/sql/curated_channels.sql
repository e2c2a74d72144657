-- Sales channels with warehouse column names.
SELECT CODIGO AS IdCanalVenta, DESCRIPCION AS Descripcion FROM canaldeventa
