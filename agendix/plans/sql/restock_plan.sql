WITH sold AS (
  SELECT idProducto AS id, sum(cant) AS n FROM detallefactura JOIN factura USING (idFact)
  WHERE fecha >= DATE '2025-07-01' - 90 AND fecha < DATE '2025-07-01' AND idProducto IS NOT NULL GROUP BY idProducto)
SELECT p.id AS producto_id, cantidad_disponible AS existencias, coalesce(n, 0) AS vendidas,
  CASE WHEN n > 0 THEN cantidad_disponible * 90.0 / n END AS dias_restantes,
  greatest(0, 5 - cantidad_disponible, CAST(ceil(greatest(coalesce(n, 0), 0) / 3.0) AS BIGINT) - cantidad_disponible) AS pedir
FROM productos p LEFT JOIN sold USING (id)
