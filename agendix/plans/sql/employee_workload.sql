SELECT c.empleado_id, strftime(c.fecha_hora, '%Y-%m') AS mes, any_value(u.nombre) AS empleado_nombre,
  count(*) AS asignadas, count(*) FILTER (WHERE c.estado = 'finalizada') AS finalizadas,
  count(*) FILTER (WHERE c.estado IN ('cancelada', 'rechazada')) AS perdidas,
  count(DISTINCT c.usuario_id) AS clientes,
  coalesce(sum(s.precio) FILTER (WHERE c.estado = 'finalizada'), 0) AS valor_finalizado
FROM citas c LEFT JOIN servicios s ON s.id = c.servicio_id LEFT JOIN usuarios u ON u.id = c.empleado_id
WHERE c.empleado_id IS NOT NULL GROUP BY c.empleado_id, strftime(c.fecha_hora, '%Y-%m')
