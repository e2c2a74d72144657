-- First ten raw sale lines by IdVenta, then raw Cantidad with NULL first.
SELECT * FROM venta ORDER BY IdVenta, Cantidad NULLS FIRST LIMIT 10
