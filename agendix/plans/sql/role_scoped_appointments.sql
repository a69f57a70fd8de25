SELECT id, usuario_id, empleado_id, servicio_id, fecha_hora, estado FROM citas WHERE empleado_id = 3
