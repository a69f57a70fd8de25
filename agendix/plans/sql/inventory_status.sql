WITH v AS (SELECT idProducto, sum(cant) AS uds, sum(subtotal) AS ing FROM detallefactura
           WHERE idProducto IS NOT NULL GROUP BY idProducto)
SELECT p.id, p.nombre, p.descripcion, p.precio, p.cantidad_disponible, p.imagen, p.creado_en, p.actualizado_en,
  CASE WHEN p.cantidad_disponible = 0 THEN 'Agotado' WHEN p.cantidad_disponible < 5 THEN 'Stock Bajo'
       WHEN p.cantidad_disponible < 10 THEN 'Stock Medio' ELSE 'Stock Suficiente' END AS estado_inventario,
  p.cantidad_disponible * p.precio AS valor_total_inventario,
  CASE WHEN EXISTS (SELECT 1 FROM alertas_inventario a WHERE a.producto_id = p.id AND a.estado = 'PENDIENTE')
       THEN 'Sí' ELSE 'No' END AS tiene_alerta_activa,
  coalesce(v.uds, 0) AS total_vendido, coalesce(v.ing, 0) AS ingresos_generados,
  '₡' || translate(format('{:,.2f}', p.precio), ',.', ' ,') AS precio_formatted
FROM productos p LEFT JOIN v ON v.idProducto = p.id
