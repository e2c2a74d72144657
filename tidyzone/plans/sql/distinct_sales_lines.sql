-- Each distinct raw sale line once.
SELECT DISTINCT * FROM venta
