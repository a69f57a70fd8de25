SELECT id, nombre, correo, cedula, rol, telefono, creado_en,
  row_number() OVER (ORDER BY lower(rtrim(nombre)), id) AS posicion FROM usuarios
