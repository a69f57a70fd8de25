SELECT id, fecha_hora, estado, servicio_id, nombre_invitado, cedula_invitado, telefono_invitado, 'invitado' AS tipo
FROM citas WHERE usuario_id IS NULL
