WITH days AS (SELECT CAST(range AS DATE) AS dia FROM range(DATE '2025-07-01', DATE '2026-01-01', INTERVAL 1 DAY)),
states AS (
  SELECT id, -1 AS seq, TIMESTAMP '1900-01-01' AS ts, true AS there, cantidad_disponible AS q, precio AS p FROM productos
  UNION ALL
  SELECT CASE WHEN op = 'DELETE' THEN "before".id ELSE "after".id END, seq, ts, op <> 'DELETE', "after".cantidad_disponible, "after".precio
  FROM (SELECT DISTINCT ON (seq) * FROM cambios_productos)),
closing AS (
  SELECT id, dia, arg_max({'there': there, 'q': q, 'p': p}, seq) AS s FROM days JOIN states ON ts < dia + INTERVAL 1 DAY
  WHERE id IS NOT NULL GROUP BY id, dia)
SELECT id AS producto_id, dia, s.q AS cantidad_cierre, CAST(s.q AS DECIMAL(10,0)) * s.p AS valor_cierre FROM closing WHERE s.there
