WITH l AS (
  SELECT CASE WHEN idProducto IS NOT NULL THEN 'producto' ELSE 'servicio' END AS tipo_item,
    coalesce(idProducto, idServicio) AS item_id, cant, precio FROM detallefactura
  WHERE coalesce(idProducto, idServicio) IS NOT NULL),
c AS (SELECT 'producto' AS tipo_item, id AS item_id, nombre, precio AS precio_actual FROM productos
      UNION ALL SELECT 'servicio', id, nombre, precio FROM servicios)
SELECT c.tipo_item, c.item_id, c.nombre, c.precio_actual, count(*) AS lineas,
  count(*) FILTER (WHERE l.precio < c.precio_actual) AS lineas_por_debajo,
  count(*) FILTER (WHERE l.precio > c.precio_actual) AS lineas_por_encima,
  sum((c.precio_actual - l.precio) * l.cant) AS diferencia_catalogo
FROM l JOIN c ON c.tipo_item = l.tipo_item AND c.item_id = l.item_id
GROUP BY c.tipo_item, c.item_id, c.nombre, c.precio_actual
