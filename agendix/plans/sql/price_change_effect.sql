WITH feed AS (SELECT DISTINCT ON (seq) * FROM cambios_citas),
made AS (SELECT ts, "after".servicio_id AS servicio_id FROM feed WHERE op = 'INSERT'),
covered AS (SELECT min(ts) AS first, max(ts) AS last FROM feed),
changed AS (
  SELECT DISTINCT ON (seq) seq, "after".id AS servicio_id, ts AS fecha_cambio, "before".precio AS precio_anterior, "after".precio AS precio_nuevo
  FROM cambios_servicios WHERE op = 'UPDATE' AND "before".precio <> "after".precio),
spans AS (
  SELECT c.*,
    (SELECT count(*) FROM made m WHERE m.servicio_id = c.servicio_id AND m.ts >= c.fecha_cambio - INTERVAL 28 DAY AND m.ts < c.fecha_cambio) AS reservas_antes,
    (SELECT count(*) FROM made m WHERE m.servicio_id = c.servicio_id AND m.ts >= c.fecha_cambio AND m.ts < c.fecha_cambio + INTERVAL 28 DAY) AS reservas_despues,
    (SELECT count(*) FROM made m WHERE m.ts >= c.fecha_cambio - INTERVAL 28 DAY AND m.ts < c.fecha_cambio) AS todas_antes,
    (SELECT count(*) FROM made m WHERE m.ts >= c.fecha_cambio AND m.ts < c.fecha_cambio + INTERVAL 28 DAY) AS todas_despues
  FROM changed c)
SELECT s.*,
  CASE WHEN reservas_antes > 0 AND todas_antes > 0 AND todas_despues > 0
    THEN (reservas_despues / reservas_antes) / (todas_despues / todas_antes) END AS indice,
  coalesce(fecha_cambio - INTERVAL 28 DAY >= first AND fecha_cambio + INTERVAL 28 DAY <= last, false) AS completo
FROM spans s CROSS JOIN covered
