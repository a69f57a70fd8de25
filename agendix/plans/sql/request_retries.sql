WITH r AS (SELECT DISTINCT ON (seq) * FROM solicitudes)
SELECT a.seq, max(b.seq) AS original_seq,
  arg_max(epoch_us(a.recibido_en) - epoch_us(b.recibido_en), b.seq) / 1e6 AS segundos
FROM r a JOIN r b ON b.seq < a.seq AND a.metodo IS NOT DISTINCT FROM b.metodo AND a.ruta IS NOT DISTINCT FROM b.ruta
  AND a.usuario_id IS NOT DISTINCT FROM b.usuario_id AND a.rol IS NOT DISTINCT FROM b.rol
  AND a.cuerpo IS NOT DISTINCT FROM b.cuerpo
  AND b.recibido_en >= a.recibido_en - INTERVAL 10 SECOND AND b.recibido_en <= a.recibido_en
GROUP BY a.seq
