WITH cf AS (SELECT DISTINCT ON (seq) *, CASE WHEN op = 'DELETE' THEN "before".id ELSE "after".id END AS cid
            FROM cambios_citas),
bk AS (SELECT "after".id AS cita_id, arg_min(ts, seq) AS reservado_en, min(seq) AS bseq FROM cf WHERE op = 'INSERT'
       GROUP BY "after".id),
l AS (SELECT bk.*, cf.seq, cf.ts, cf.op, cf."before".estado AS be, cf."after".estado AS ae
      FROM bk JOIN cf ON cf.cid = bk.cita_id AND cf.seq >= bk.bseq),
m AS (SELECT *, seq > bseq AND (be IS NULL OR be <> ae) AS moved FROM l)
SELECT cita_id, reservado_en,
  arg_min(ts, seq) FILTER (WHERE moved AND ae = 'confirmada') AS confirmada_en,
  arg_min(ts, seq) FILTER (WHERE moved AND ae = 'finalizada') AS finalizada_en,
  arg_min(ts, seq) FILTER (WHERE moved AND ae = 'cancelada') AS cancelada_en,
  arg_min(ts, seq) FILTER (WHERE moved AND ae = 'rechazada') AS rechazada_en,
  (epoch_us(arg_min(ts, seq) FILTER (WHERE moved AND ae = 'confirmada')) - epoch_us(reservado_en)) / 3.6e9
    AS horas_a_confirmar,
  arg_max(CASE WHEN op = 'DELETE' THEN NULL ELSE ae END, seq) AS estado_final
FROM m GROUP BY cita_id, reservado_en
