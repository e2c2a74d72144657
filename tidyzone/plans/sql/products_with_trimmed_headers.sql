-- Products with padding removed from column names.
SELECT * FROM producto
