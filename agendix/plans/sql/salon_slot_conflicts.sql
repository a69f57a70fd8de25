WITH occ AS (SELECT fecha_hora, count(*) AS n FROM citas WHERE estado IN ('pendiente', 'confirmada') GROUP BY fecha_hora)
SELECT c.id, 'ocupado' AS regla, c.fecha_hora, c.estado, occ.n AS ocupacion
FROM citas c JOIN occ ON occ.fecha_hora = c.fecha_hora
WHERE c.estado IN ('pendiente', 'confirmada') AND occ.n >= 2
UNION ALL
SELECT id, 'horario', fecha_hora, estado, NULL FROM citas
WHERE CAST(fecha_hora AS TIME) < TIME '08:00:00' OR CAST(fecha_hora AS TIME) > TIME '20:00:00'
