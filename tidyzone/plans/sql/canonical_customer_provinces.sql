-- Customer provinces with listed spellings replaced by their canonical name.
SELECT ID, CASE
    WHEN Provincia IN ('Valle Alto ', ' Valle Alto', 'VALLE ALTO', 'Pcia. Valle Alto', 'V. Alto') THEN 'Valle Alto'
    WHEN Provincia IN ('Costa  Serena', 'COSTA SERENA', 'Cta. Serena') THEN 'Costa Serena'
    WHEN Provincia IN ('Sierra Grnade', 'sierra grande', 'Sierra Grande ') THEN 'Sierra Grande'
    WHEN Provincia IN ('Llanos Del Sur', 'Llanos d/Sur') THEN 'Llanos del Sur'
    WHEN Provincia IN ('Rio Manso', 'RIO MANSO', 'Río  Manso', 'Río Manso') THEN 'Río Manso'
    WHEN Provincia IN ('Pto. Claro', 'Pto Claro', 'Puerto Claro ') THEN 'Puerto Claro'
    WHEN Provincia IN ('Cap. Norte', 'CapNorte', 'Cdad. Capital Norte', 'Capital') THEN 'Capital Norte'
    ELSE Provincia END AS Provincia FROM cliente
