SELECT 'usuarios' AS Tabla, count(*) AS Registros FROM usuarios UNION ALL
SELECT 'servicios', count(*) FROM servicios UNION ALL SELECT 'productos', count(*) FROM productos UNION ALL
SELECT 'citas', count(*) FROM citas UNION ALL SELECT 'factura', count(*) FROM factura UNION ALL
SELECT 'detallefactura', count(*) FROM detallefactura UNION ALL
SELECT 'alertas_inventario', count(*) FROM alertas_inventario UNION ALL
SELECT 'cambios_usuarios', count(*) FROM cambios_usuarios UNION ALL
SELECT 'cambios_productos', count(*) FROM cambios_productos UNION ALL
SELECT 'cambios_servicios', count(*) FROM cambios_servicios UNION ALL
SELECT 'cambios_citas', count(*) FROM cambios_citas UNION ALL SELECT 'solicitudes', count(*) FROM solicitudes
