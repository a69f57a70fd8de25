SELECT cedula_invitado, id, fecha_hora, estado, servicio_id, nombre_invitado, telefono_invitado FROM (
  SELECT *, row_number() OVER (PARTITION BY cedula_invitado ORDER BY fecha_hora DESC, id DESC) AS rn
  FROM citas WHERE usuario_id IS NULL AND cedula_invitado IS NOT NULL) WHERE rn = 1
