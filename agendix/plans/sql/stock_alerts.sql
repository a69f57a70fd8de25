WITH feed AS (SELECT DISTINCT ON (seq) * FROM cambios_productos),
ev AS (SELECT seq, ts, "after".id AS pid, "after".nombre AS nom, "after".cantidad_disponible AS q,
         "after".cantidad_disponible < 5 AS low
       FROM feed WHERE op IN ('INSERT', 'UPDATE') AND "after".id IS NOT NULL
         AND "after".cantidad_disponible IS NOT NULL),
w AS (SELECT *, lag(low) OVER (PARTITION BY pid ORDER BY seq) AS prev_low FROM ev),
pend AS (SELECT DISTINCT producto_id FROM alertas_inventario WHERE estado = 'PENDIENTE' AND producto_id IS NOT NULL),
opens AS (SELECT * FROM w WHERE low AND ((prev_low IS NULL AND pid NOT IN (SELECT producto_id FROM pend))
                                         OR prev_low = false)),
res AS (SELECT o.*, (SELECT min(e.seq) FROM ev e WHERE e.pid = o.pid AND NOT e.low AND e.seq > o.seq) AS hseq
        FROM opens o),
fh AS (SELECT pid, min(seq) AS hseq FROM ev WHERE NOT low GROUP BY pid)
SELECT NULL::BIGINT AS alerta_id, r.pid AS producto_id, r.seq AS abierta_seq, r.nom AS producto_nombre,
  r.q AS cantidad_actual, coalesce(h.ts, r.ts) AS fecha_alerta,
  CASE WHEN r.hseq IS NULL THEN 'PENDIENTE' ELSE 'RESUELTO' END AS estado
FROM res r LEFT JOIN ev h ON h.seq = r.hseq
UNION ALL
SELECT a.id, a.producto_id, NULL, a.producto_nombre, a.cantidad_actual,
  CASE WHEN a.estado = 'PENDIENTE' AND fh.hseq IS NOT NULL THEN h.ts ELSE a.fecha_alerta END,
  CASE WHEN a.estado = 'PENDIENTE' AND fh.hseq IS NOT NULL THEN 'RESUELTO' ELSE a.estado END
FROM alertas_inventario a LEFT JOIN fh ON fh.pid = a.producto_id LEFT JOIN ev h ON h.seq = fh.hseq
