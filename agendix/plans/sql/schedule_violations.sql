SELECT c.id, 'conflicto' AS regla, c.empleado_id, c.fecha_hora, c.estado FROM citas c
WHERE c.empleado_id IS NOT NULL AND EXISTS (
  SELECT 1 FROM citas o WHERE o.id <> c.id AND o.empleado_id = c.empleado_id AND o.fecha_hora = c.fecha_hora
    AND o.estado NOT IN ('cancelada', 'rechazada'))
UNION ALL
SELECT id, 'horario', empleado_id, fecha_hora, estado FROM citas WHERE hour(fecha_hora) < 8 OR hour(fecha_hora) >= 18
