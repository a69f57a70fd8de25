SELECT id, nombre, descripcion, precio, coalesce(imagen, '') AS imagen, cantidad_disponible
FROM productos WHERE lower(nombre) LIKE '%champú%'
