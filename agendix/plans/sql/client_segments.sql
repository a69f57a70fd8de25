WITH st AS (
  SELECT c.usuario_id AS cliente_id, count(*) AS total_citas,
    count(*) FILTER (WHERE c.estado = 'finalizada') AS citas_completadas,
    count(*) FILTER (WHERE c.estado = 'cancelada') AS citas_canceladas,
    CAST(coalesce(sum(s.precio) FILTER (WHERE c.estado = 'finalizada'), 0) AS DECIMAL(12,2)) AS gasto_total,
    CAST(max(c.fecha_hora) AS DATE) AS ultima_cita
  FROM citas c LEFT JOIN servicios s ON s.id = c.servicio_id
  WHERE c.usuario_id IS NOT NULL GROUP BY c.usuario_id),
j AS (
  SELECT u.id AS cliente_id, u.nombre, u.correo, u.cedula, u.telefono, u.creado_en AS fecha_registro,
    coalesce(st.total_citas, 0) AS total_citas, coalesce(st.citas_completadas, 0) AS citas_completadas,
    coalesce(st.citas_canceladas, 0) AS citas_canceladas, coalesce(st.gasto_total, 0) AS gasto_total, st.ultima_cita
  FROM usuarios u LEFT JOIN st ON st.cliente_id = u.id WHERE u.rol = 'cliente')
SELECT *,
  CASE WHEN total_citas = 0 THEN 0
       ELSE CAST((citas_completadas * 20000 + total_citas) // (2 * total_citas) AS DECIMAL(18,0)) / 100 END
    AS porcentaje_completadas,
  CASE WHEN total_citas = 0 THEN 0
       ELSE CAST((citas_canceladas * 20000 + total_citas) // (2 * total_citas) AS DECIMAL(18,0)) / 100 END
    AS porcentaje_canceladas,
  CASE WHEN citas_completadas = 0 THEN 0
       ELSE CAST((CAST(gasto_total * 100 AS BIGINT) * 2 + citas_completadas) // (2 * citas_completadas)
                 AS DECIMAL(18,0)) / 100 END AS gasto_promedio_por_cita,
  CASE WHEN gasto_total >= 100000 THEN 'Premium' WHEN gasto_total >= 50000 THEN 'Frecuente'
       WHEN gasto_total >= 20000 THEN 'Regular' WHEN gasto_total > 0 THEN 'Nuevo' ELSE 'Sin Compras' END
    AS categoria_cliente,
  date_diff('day', ultima_cita, DATE '2025-07-01') AS dias_desde_ultima_cita
FROM j
