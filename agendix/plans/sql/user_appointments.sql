SELECT c.id, c.fecha_hora, c.estado, 'usuario' AS tipo,
  struct_pack(id := s.id, nombre := s.nombre, precio := s.precio) AS servicio,
  struct_pack(id := u.id, nombre := u.nombre, cedula := u.cedula, correo := u.correo) AS cliente
FROM citas c JOIN servicios s ON s.id = c.servicio_id JOIN usuarios u ON u.id = c.usuario_id
