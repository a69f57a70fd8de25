WITH feed AS (SELECT DISTINCT ON (seq) * FROM cambios_servicios)
SELECT seq, "after".id AS servicio_id, "after".nombre AS servicio_nombre, "before".precio AS precio_anterior,
  "after".precio AS precio_nuevo,
  CASE WHEN "before".precio > 0 THEN
    CAST(CASE WHEN "after".precio >= "before".precio
              THEN (CAST(("after".precio - "before".precio) * 100 AS BIGINT) * 20000 + CAST("before".precio * 100 AS BIGINT)) // (2 * CAST("before".precio * 100 AS BIGINT))
              ELSE -((CAST(("before".precio - "after".precio) * 100 AS BIGINT) * 20000 + CAST("before".precio * 100 AS BIGINT)) // (2 * CAST("before".precio * 100 AS BIGINT))) END
         AS DECIMAL(18,0)) / 100
  ELSE 0 END AS porcentaje_cambio,
  CASE WHEN "after".precio > "before".precio THEN 'Aumento de precio' ELSE 'Reducción de precio' END AS motivo,
  ts AS fecha_cambio
FROM feed WHERE op = 'UPDATE' AND "before".precio IS NOT NULL AND "after".precio IS NOT NULL
  AND "before".precio <> "after".precio
