WITH feed AS (SELECT DISTINCT ON (seq) * FROM cambios_usuarios),
f AS (SELECT *, CASE WHEN op = 'DELETE' THEN "before".id ELSE "after".id END AS uid FROM feed),
a AS (
  SELECT seq, 'registro_completo' AS campo_modificado, uid AS usuario_id, op AS accion, NULL AS valor_anterior,
    'Nombre:' || coalesce("after".nombre, '') || ' Email:' || coalesce("after".correo, '') || ' Rol:' ||
    coalesce("after".rol, '') || ' Cedula:' || coalesce("after".cedula, '') AS valor_nuevo,
    ts AS fecha_modificacion, actor AS usuario_modificador FROM f WHERE op = 'INSERT'
  UNION ALL
  SELECT seq, 'registro_completo', uid, op,
    'Nombre:' || coalesce("before".nombre, '') || ' Email:' || coalesce("before".correo, '') || ' Rol:' ||
    coalesce("before".rol, '') || ' Cedula:' || coalesce("before".cedula, ''), NULL, ts, actor FROM f WHERE op = 'DELETE'
  UNION ALL
  SELECT seq, 'nombre', uid, op, "before".nombre, "after".nombre, ts, actor FROM f
  WHERE op = 'UPDATE' AND lower(rtrim("before".nombre)) IS DISTINCT FROM lower(rtrim("after".nombre))
  UNION ALL
  SELECT seq, 'correo', uid, op, "before".correo, "after".correo, ts, actor FROM f
  WHERE op = 'UPDATE' AND lower(rtrim("before".correo)) IS DISTINCT FROM lower(rtrim("after".correo))
  UNION ALL
  SELECT seq, 'rol', uid, op, "before".rol, "after".rol, ts, actor FROM f
  WHERE op = 'UPDATE' AND lower(rtrim("before".rol)) IS DISTINCT FROM lower(rtrim("after".rol))
  UNION ALL
  SELECT seq, 'telefono', uid, op, "before".telefono, "after".telefono, ts, actor FROM f
  WHERE op = 'UPDATE' AND lower(rtrim(coalesce("before".telefono, ''))) <> lower(rtrim(coalesce("after".telefono, ''))))
SELECT a.seq, a.campo_modificado, a.usuario_id, u.nombre AS usuario_nombre, u.correo AS usuario_correo, a.accion,
  a.valor_anterior, a.valor_nuevo, a.fecha_modificacion, a.usuario_modificador,
  strftime(a.fecha_modificacion, '%d/%m/%Y %H:%M') AS fecha_formatted,
  date_diff('day', CAST(a.fecha_modificacion AS DATE), DATE '2026-01-01') AS dias_transcurridos,
  CASE a.accion WHEN 'INSERT' THEN 'Creación' WHEN 'UPDATE' THEN 'Modificación' WHEN 'DELETE' THEN 'Eliminación'
       ELSE 'Desconocido' END AS tipo_cambio,
  CASE WHEN a.campo_modificado IN ('rol', 'correo') THEN 'Alta' WHEN a.campo_modificado IN ('nombre', 'telefono')
       THEN 'Media' ELSE 'Baja' END AS importancia_cambio
FROM a LEFT JOIN usuarios u ON u.id = a.usuario_id
