SELECT f.idFact, 'factura_' || f.idFact AS nombre_archivo,
  ['FACTURA #' || f.idFact, 'Cliente: ' || coalesce(coalesce(u.nombre, c.nombre_invitado), ''),
   'Cedula: ' || coalesce(coalesce(u.cedula, c.cedula_invitado), ''), 'Fecha: ' || coalesce(strftime(f.fecha, '%Y-%m-%d'), ''),
   'Total: $' || coalesce(CAST(f.total AS VARCHAR), '')] AS lineas
FROM factura f JOIN citas c ON c.id = f.idCita LEFT JOIN usuarios u ON u.id = c.usuario_id
