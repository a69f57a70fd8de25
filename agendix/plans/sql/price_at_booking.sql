WITH sf AS (SELECT DISTINCT ON (seq) *, CASE WHEN op = 'DELETE' THEN "before".id ELSE "after".id END AS sid
            FROM cambios_servicios),
cf AS (SELECT DISTINCT ON (seq) * FROM cambios_citas),
b AS (SELECT seq, "after".id AS cita_id, "after".servicio_id AS servicio_id, ts FROM cf WHERE op = 'INSERT'),
lastchg AS (SELECT sid, arg_max(op, seq) AS op, arg_max("after".precio, seq) AS p FROM sf WHERE sid IS NOT NULL GROUP BY sid),
cur AS (SELECT s.id, s.precio FROM servicios s WHERE s.id NOT IN (SELECT sid FROM lastchg)
        UNION ALL SELECT sid, p FROM lastchg WHERE op <> 'DELETE'),
pick AS (
  SELECT b.seq, (SELECT arg_max(CASE WHEN f.op = 'DELETE' THEN NULL ELSE struct_pack(p := f."after".precio) END,
                                  struct_pack(t := f.ts, s := f.seq))
                 FROM sf f WHERE f.sid = b.servicio_id AND f.ts <= b.ts) AS pv,
         (SELECT count(*) FROM sf f WHERE f.sid = b.servicio_id AND f.ts <= b.ts) AS n
  FROM b)
SELECT b.seq, b.cita_id, b.servicio_id, b.ts AS reservado_en,
  CASE WHEN pick.n = 0 THEN s.precio ELSE pick.pv.p END AS precio_vigente, cur.precio AS precio_actual
FROM b JOIN pick ON pick.seq = b.seq LEFT JOIN servicios s ON s.id = b.servicio_id LEFT JOIN cur ON cur.id = b.servicio_id
