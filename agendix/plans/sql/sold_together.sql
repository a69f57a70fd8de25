WITH items AS (
  SELECT DISTINCT idFact, CASE WHEN idProducto IS NOT NULL THEN 'p:' || idProducto ELSE 's:' || idServicio END AS item
  FROM detallefactura WHERE idProducto IS NOT NULL OR idServicio IS NOT NULL),
single AS (SELECT item, count(*) AS n FROM items GROUP BY item),
pairs AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS facturas FROM items a JOIN items b ON a.idFact = b.idFact AND a.item < b.item GROUP BY ALL)
SELECT item_a, item_b, facturas, a.n AS facturas_a, b.n AS facturas_b,
  facturas * CAST((SELECT count(DISTINCT idFact) FROM items) AS DOUBLE) / (a.n * b.n) AS elevacion
FROM pairs JOIN single a ON a.item = item_a JOIN single b ON b.item = item_b
