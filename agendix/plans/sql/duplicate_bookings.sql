WITH k AS (
  SELECT id, servicio_id, fecha_hora,
    CASE WHEN usuario_id IS NOT NULL THEN 'u:' || usuario_id
         WHEN length(regexp_replace(cedula_invitado, '[^0-9]', '', 'g')) > 0
           THEN 'g:' || regexp_replace(cedula_invitado, '[^0-9]', '', 'g') END AS cliente
  FROM citas)
SELECT cliente, servicio_id, fecha_hora, count(*) AS n, list(id ORDER BY id) AS ids, min(id) AS primera_id
FROM k WHERE cliente IS NOT NULL GROUP BY cliente, servicio_id, fecha_hora HAVING count(*) >= 2
