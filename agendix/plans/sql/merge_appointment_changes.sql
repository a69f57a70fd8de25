WITH feed AS (SELECT DISTINCT ON (seq) * FROM cambios_citas),
k AS (SELECT CASE WHEN op = 'DELETE' THEN "before".id ELSE "after".id END AS key, seq, op, "after" AS img FROM feed),
last AS (SELECT key, arg_max(op, seq) AS op, arg_max(img, seq) AS img FROM k WHERE key IS NOT NULL GROUP BY key)
SELECT * FROM citas WHERE id NOT IN (SELECT key FROM last)
UNION ALL
SELECT UNNEST(img) FROM last WHERE op <> 'DELETE'
