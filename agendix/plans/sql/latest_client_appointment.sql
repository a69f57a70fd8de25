SELECT x.usuario_id, x.id, x.fecha_hora, x.estado,
  CASE WHEN s.id IS NULL THEN NULL ELSE struct_pack(id := s.id, nombre := s.nombre, precio := s.precio) END AS servicio
FROM (SELECT *, row_number() OVER (PARTITION BY usuario_id ORDER BY fecha_hora DESC, id DESC) AS rn
      FROM citas WHERE usuario_id IS NOT NULL) x LEFT JOIN servicios s ON s.id = x.servicio_id
WHERE x.rn = 1
