SELECT id, producto_id, producto_nombre, cantidad_actual, fecha_alerta, estado FROM alertas_inventario
WHERE estado = 'PENDIENTE'
