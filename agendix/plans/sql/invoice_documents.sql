WITH lines AS (
  SELECT d.idFact, list(struct_pack(
      idDetalle := d.idDetalle,
      tipo := CASE WHEN d.idProducto IS NOT NULL THEN 'producto' ELSE 'servicio' END,
      item_id := CASE WHEN d.idProducto IS NOT NULL THEN d.idProducto ELSE d.idServicio END,
      nombre := CASE WHEN d.idProducto IS NOT NULL THEN p.nombre ELSE s.nombre END,
      cant := d.cant, precio := d.precio, subtotal := d.subtotal) ORDER BY d.idDetalle) AS detalles
  FROM detallefactura d LEFT JOIN productos p ON p.id = d.idProducto LEFT JOIN servicios s ON s.id = d.idServicio
  GROUP BY d.idFact)
SELECT f.idFact, f.idCita, f.fecha, f.subtotal, f.impuesto, f.total, f.observaciones,
  CASE WHEN c.usuario_id IS NOT NULL
    THEN struct_pack(usuario_id := c.usuario_id, nombre := coalesce(u.nombre, ''), cedula := coalesce(u.cedula, ''),
                     correo := coalesce(u.correo, ''))
    ELSE struct_pack(usuario_id := 0::BIGINT, nombre := coalesce(c.nombre_invitado, ''),
                     cedula := coalesce(c.cedula_invitado, ''), correo := 'No disponible') END AS cliente,
  coalesce(lines.detalles, []) AS detalles
FROM factura f JOIN citas c ON c.id = f.idCita LEFT JOIN usuarios u ON u.id = c.usuario_id
LEFT JOIN lines ON lines.idFact = f.idFact
