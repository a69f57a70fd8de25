SELECT f.idFact, f.numero_factura, u.nombre AS cliente, f.subtotal, f.impuesto, f.total, f.estado,
  (SELECT count(*) FROM detallefactura d WHERE d.idFact = f.idFact) AS lineas
FROM factura f JOIN usuarios u ON u.id = f.usuario_id
