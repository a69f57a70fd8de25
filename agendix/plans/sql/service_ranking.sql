WITH d AS (
  SELECT servicio_id, count(*) AS tot,
         count(*) FILTER (WHERE estado = 'finalizada') AS comp,
         count(*) FILTER (WHERE estado IN ('pendiente', 'confirmada')) AS pend,
         count(*) FILTER (WHERE estado = 'cancelada') AS canc
  FROM citas GROUP BY servicio_id),
b AS (SELECT idServicio, sum(subtotal) AS fact FROM detallefactura WHERE idServicio IS NOT NULL GROUP BY idServicio),
s AS (
  SELECT s.id, s.nombre, s.descripcion, s.precio, s.creado_en,
         coalesce(d.tot, 0) AS total_citas_solicitadas, coalesce(d.comp, 0) AS citas_completadas,
         coalesce(d.pend, 0) AS citas_pendientes, coalesce(d.canc, 0) AS citas_canceladas,
         CAST(coalesce(d.comp, 0) * s.precio AS DECIMAL(20,2)) AS ingresos_por_citas_completadas,
         CAST(coalesce(b.fact, 0) AS DECIMAL(20,2)) AS ingresos_facturados
  FROM servicios s LEFT JOIN d ON d.servicio_id = s.id LEFT JOIN b ON b.idServicio = s.id)
SELECT *,
  CASE WHEN total_citas_solicitadas = 0 THEN 0
       ELSE CAST((citas_completadas * 20000 + total_citas_solicitadas) // (2 * total_citas_solicitadas) AS DECIMAL(18,0)) / 100 END
    AS porcentaje_completadas,
  rank() OVER (ORDER BY total_citas_solicitadas DESC) AS ranking_popularidad,
  rank() OVER (ORDER BY ingresos_por_citas_completadas DESC) AS ranking_ingresos,
  '₡' || translate(format('{:,.2f}', precio), ',.', ' ,') AS precio_formatted
FROM s
