SELECT c.id, c.usuario_id, c.servicio_id, c.fecha_hora, s.precio,
  date_diff('day', CAST(c.fecha_hora AS DATE), DATE '2025-07-01') AS dias
FROM citas c LEFT JOIN servicios s ON s.id = c.servicio_id
WHERE c.estado = 'finalizada' AND NOT EXISTS (SELECT 1 FROM factura f WHERE f.idCita = c.id)
