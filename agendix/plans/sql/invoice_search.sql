SELECT f.idFact, f.numero_factura, f.idCita,
  CASE WHEN ui.id IS NOT NULL THEN ui.nombre WHEN uc.id IS NOT NULL THEN uc.nombre ELSE c.nombre_invitado END
    AS cliente_nombre,
  CASE WHEN ui.id IS NOT NULL THEN ui.cedula WHEN uc.id IS NOT NULL THEN uc.cedula ELSE c.cedula_invitado END
    AS cliente_cedula,
  CASE WHEN ui.id IS NOT NULL THEN ui.correo WHEN uc.id IS NOT NULL THEN uc.correo ELSE NULL END AS cliente_correo,
  f.subtotal, f.impuesto, f.total, f.estado, f.metodo_pago, f.fecha_emision
FROM factura f LEFT JOIN citas c ON c.id = f.idCita
LEFT JOIN usuarios ui ON ui.id = f.usuario_id LEFT JOIN usuarios uc ON uc.id = c.usuario_id
WHERE f.estado = 'pendiente' AND f.fecha_emision BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-06-30 23:59:59'
