SELECT count(*) AS total_facturas, count(*) FILTER (WHERE estado = 'pendiente') AS pendientes,
  count(*) FILTER (WHERE estado = 'pagada') AS pagadas, count(*) FILTER (WHERE estado = 'anulada') AS anuladas,
  CAST(coalesce(sum(total), 0) AS DECIMAL(20,2)) AS suma_total, sum(total)::DOUBLE / count(*) AS promedio_total
FROM factura
