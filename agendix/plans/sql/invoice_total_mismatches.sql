WITH l AS (SELECT idFact, CAST(sum(cant * precio) * 100 AS BIGINT) AS cents FROM detallefactura GROUP BY idFact),
r AS (SELECT f.idFact, f.subtotal, f.impuesto, f.total, coalesce(l.cents, 0) AS cents FROM factura f
      LEFT JOIN l ON l.idFact = f.idFact),
c AS (SELECT *, CAST(cents AS DECIMAL(18,0)) / 100 AS sc, CAST((cents * 13 + 50) // 100 AS DECIMAL(18,0)) / 100 AS ic,
             CAST((cents * 113 + 50) // 100 AS DECIMAL(18,0)) / 100 AS tc FROM r)
SELECT idFact, subtotal AS subtotal_guardado, impuesto AS impuesto_guardado, total AS total_guardado,
  sc AS subtotal_calculado, ic AS impuesto_calculado, tc AS total_calculado, total - tc AS diferencia_total
FROM c WHERE subtotal <> sc OR impuesto <> ic OR total <> tc
