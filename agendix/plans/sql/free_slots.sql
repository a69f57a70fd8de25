WITH slots AS (
  SELECT u.id AS empleado_id, g.generate_series AS fecha_hora
  FROM usuarios u, generate_series(TIMESTAMP '2025-07-01 08:00:00', TIMESTAMP '2025-07-07 17:30:00', INTERVAL 30 MINUTE) g
  WHERE u.rol = 'empleado' AND hour(g.generate_series) BETWEEN 8 AND 17)
SELECT s.empleado_id, s.fecha_hora FROM slots s
WHERE NOT EXISTS (SELECT 1 FROM citas c WHERE c.empleado_id = s.empleado_id AND c.fecha_hora = s.fecha_hora
                  AND c.estado NOT IN ('cancelada', 'rechazada'))
