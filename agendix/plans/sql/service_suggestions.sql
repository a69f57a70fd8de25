WITH had AS (SELECT DISTINCT usuario_id, servicio_id FROM citas WHERE usuario_id IS NOT NULL AND estado = 'finalizada'),
clients AS (SELECT servicio_id, count(*) AS n FROM had GROUP BY ALL),
together AS (
  SELECT a.servicio_id AS one, b.servicio_id AS other, count(*) AS n
  FROM had a JOIN had b ON a.usuario_id = b.usuario_id AND a.servicio_id <> b.servicio_id GROUP BY ALL),
alike AS (
  SELECT one, other, t.n / (x.n + y.n - t.n) AS likeness
  FROM together t JOIN clients x ON x.servicio_id = one JOIN clients y ON y.servicio_id = other),
scored AS (
  SELECT usuario_id, other AS servicio_id, round(sum(likeness), 6) AS puntos
  FROM had JOIN alike ON one = servicio_id
  WHERE other IN (SELECT id FROM servicios) AND (usuario_id, other) NOT IN (SELECT (usuario_id, servicio_id) FROM had)
  GROUP BY ALL)
SELECT usuario_id, CAST(row_number() OVER (PARTITION BY usuario_id ORDER BY puntos DESC, servicio_id) AS INT) AS puesto, servicio_id, puntos
FROM scored WHERE puntos > 0 QUALIFY puesto <= 5
