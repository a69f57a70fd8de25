WITH days AS (
  SELECT DISTINCT usuario_id, CAST(fecha_hora AS DATE) AS dia FROM citas
  WHERE usuario_id IS NOT NULL AND estado = 'finalizada' AND fecha_hora < TIMESTAMP '2025-07-01'),
gaps AS (SELECT *, dia - lag(dia) OVER (PARTITION BY usuario_id ORDER BY dia) AS gap FROM days)
SELECT usuario_id, count(*) AS dias_visita, CAST(median(gap) AS DOUBLE) AS intervalo_mediano, max(dia) AS ultima_visita,
  DATE '2025-07-01' - max(dia) AS dias_ausente, DATE '2025-07-01' - max(dia) - median(gap) AS atraso
FROM gaps GROUP BY usuario_id HAVING count(*) > 1
