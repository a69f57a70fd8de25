SELECT idFact, idCita, fecha, total, numero_factura, estado, row_number() OVER (ORDER BY idFact DESC) AS rango
FROM factura ORDER BY idFact DESC LIMIT 10
