SELECT f.idFact, (SELECT count(*) FROM detallefactura d WHERE d.idFact = f.idFact) AS lineas_borradas
FROM factura f WHERE f.estado = 'anulada'
