SELECT f.numero_factura, d.idDetalle, CASE WHEN d.idProducto IS NOT NULL THEN 'producto' ELSE 'servicio' END AS tipo_item,
  coalesce(d.idProducto, d.idServicio) AS item_id, d.descripcion, d.cant, d.precio, d.subtotal
FROM detallefactura d JOIN factura f ON f.idFact = d.idFact WHERE f.numero_factura IS NOT NULL
