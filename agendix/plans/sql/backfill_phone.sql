SELECT id, nombre, correo, cedula, contrasena, rol, coalesce(telefono, '0000-0000') AS telefono, creado_en, actualizado_en
FROM usuarios
