SELECT c.usuario_id AS cliente_id, count(*) AS total_citas,
  count(*) FILTER (WHERE c.estado = 'finalizada') AS citas_completadas,
  count(*) FILTER (WHERE c.estado = 'cancelada') AS citas_canceladas,
  CAST(coalesce(sum(s.precio) FILTER (WHERE c.estado = 'finalizada'), 0) AS DECIMAL(12,2)) AS gasto_total,
  CAST(max(c.fecha_hora) AS DATE) AS ultima_cita
FROM citas c LEFT JOIN servicios s ON s.id = c.servicio_id
WHERE c.usuario_id IS NOT NULL GROUP BY c.usuario_id
