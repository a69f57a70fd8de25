SELECT c.id AS cita_id, u.correo, c.fecha_hora,
  'Notificación enviada a ' || u.correo || ' para su cita el ' || strftime(c.fecha_hora, '%Y-%m-%d %H:%M') AS mensaje
FROM citas c JOIN usuarios u ON u.id = c.usuario_id
WHERE c.fecha_hora >= TIMESTAMP '2025-07-01 00:00:00' AND c.fecha_hora < TIMESTAMP '2025-07-08 00:00:00'
