WITH l AS (SELECT idFact, sum(cant * precio) AS s,
             sum(cant * precio) FILTER (WHERE idProducto IS NOT NULL) AS p,
             sum(cant * precio) FILTER (WHERE idServicio IS NOT NULL) AS v
           FROM detallefactura GROUP BY idFact),
i AS (SELECT strftime(f.fecha, '%Y-%m') AS mes, CAST(coalesce(l.s, 0) * 100 AS BIGINT) AS cents, l.p, l.v
      FROM factura f LEFT JOIN l ON l.idFact = f.idFact)
SELECT mes, count(*) AS facturas, CAST(sum(cents) AS DECIMAL(20,0)) / 100 AS subtotal,
  CAST(sum((cents * 13 + 50) // 100) AS DECIMAL(20,0)) / 100 AS impuesto,
  CAST(sum((cents * 113 + 50) // 100) AS DECIMAL(20,0)) / 100 AS total,
  coalesce(sum(p), 0) AS ventas_productos, coalesce(sum(v), 0) AS ventas_servicios
FROM i GROUP BY mes
