SELECT c.fecha_hora, CAST(c.fecha_hora AS DATE) AS fecha, hour(c.fecha_hora) AS hora, count(*) AS total_citas,
  count(*) FILTER (WHERE c.estado = 'confirmada') AS citas_confirmadas,
  count(*) FILTER (WHERE c.estado = 'pendiente') AS citas_pendientes,
  count(*) FILTER (WHERE c.estado = 'finalizada') AS citas_finalizadas,
  0 AS citas_canceladas, dayname(c.fecha_hora) AS dia_semana, strftime(c.fecha_hora, '%d/%m/%Y') AS fecha_formatted,
  CASE WHEN count(*) >= 3 THEN 'Completo' WHEN count(*) = 2 THEN 'Alto' ELSE 'Medio' END AS nivel_ocupacion,
  string_agg(s.nombre, ', ' ORDER BY lower(rtrim(s.nombre)), s.nombre) AS servicios_programados
FROM citas c JOIN servicios s ON s.id = c.servicio_id
WHERE c.estado NOT IN ('cancelada', 'rechazada')
GROUP BY c.fecha_hora
