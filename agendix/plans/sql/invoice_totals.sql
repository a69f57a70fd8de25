WITH l AS (SELECT idFact, sum(cant * precio) AS s, count(*) AS n FROM detallefactura GROUP BY idFact)
SELECT f.idFact, CAST(coalesce(l.s, 0) AS DECIMAL(10,2)) AS subtotal,
  CAST((CAST(coalesce(l.s, 0) * 100 AS BIGINT) * 13 + 50) // 100 AS DECIMAL(18,0)) / 100 AS impuesto,
  CAST((CAST(coalesce(l.s, 0) * 100 AS BIGINT) * 113 + 50) // 100 AS DECIMAL(18,0)) / 100 AS total,
  coalesce(l.n, 0) AS lineas
FROM factura f LEFT JOIN l ON l.idFact = f.idFact
