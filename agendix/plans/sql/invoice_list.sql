SELECT f.idFact, f.idCita, coalesce(u.nombre, c.nombre_invitado) AS nombre_cliente,
  coalesce(u.cedula, c.cedula_invitado) AS cedula_cliente, f.fecha, c.fecha_hora AS fecha_cita, f.total,
  'activa' AS estado
FROM factura f JOIN citas c ON c.id = f.idCita LEFT JOIN usuarios u ON u.id = c.usuario_id
