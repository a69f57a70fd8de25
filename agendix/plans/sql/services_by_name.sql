SELECT id, nombre, descripcion, precio, creado_en, actualizado_en,
  row_number() OVER (ORDER BY lower(rtrim(nombre)), id) AS posicion FROM servicios
