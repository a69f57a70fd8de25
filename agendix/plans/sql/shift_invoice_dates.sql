SELECT idFact,
  CASE WHEN idFact % 10 = 7 THEN DATE '2025-06-01' ELSE fecha END AS fecha,
  CASE WHEN idFact % 10 = 7 THEN TIMESTAMP '2025-06-01 00:00:00' ELSE fecha_emision END AS fecha_emision
FROM factura
