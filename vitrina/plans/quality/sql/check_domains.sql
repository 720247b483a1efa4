WITH coded (table_name, column_name, value, allowed) AS (
    SELECT 'museo', 'horario.dia', unnest(horario).dia::VARCHAR, ['1', '2', '3', '4', '5', '6', '7']
    FROM museo
    UNION ALL
    SELECT 'ticket', 'tipo_ticket', tipo_ticket, ['niño', 'adulto', 'tercera edad'] FROM ticket
    UNION ALL
    SELECT 'solicitud_ticket', 'tipo_ticket', tipo_ticket, ['niño', 'adulto', 'tercera edad']
    FROM solicitud_ticket
    UNION ALL
    SELECT 'obra', 'tipo_obra', tipo_obra, ['pintura', 'escultura'] FROM obra
    UNION ALL
    SELECT 'historico_obra_movimiento', 'tipo_obtencion', tipo_obtencion,
           ['comprado', 'donado', 'comprado a otro museo', 'donado de otro museo']
    FROM historico_obra_movimiento
    UNION ALL
    SELECT 'historico_obra_movimiento', 'destacada', destacada, ['si', 'no']
    FROM historico_obra_movimiento
    UNION ALL
    SELECT 'historico_obra_movimiento', 'planes.tipo_resposable', unnest(planes).tipo_resposable,
           ['curador', 'restaurador', 'otro']
    FROM historico_obra_movimiento
    UNION ALL
    SELECT 'historico_empleado', 'rol_empleado', rol_empleado,
           ['curador', 'restaurador', 'administrativo', 'director']
    FROM historico_empleado
    UNION ALL
    SELECT 'estructura', 'nivel', nivel, ['Nivel 1', 'Nivel 2', 'Nivel 3', 'Nivel 4']
    FROM estructura WHERE clase = 'organizacional'
    UNION ALL
    SELECT 'estructura', 'tipo', tipo,
           ['direccion', 'departamento', 'seccion', 'subdepartamento', 'subseccion']
    FROM estructura WHERE clase = 'organizacional'
    UNION ALL
    SELECT 'estructura', 'tipo', tipo, ['edificio', 'piso', 'area seccion']
    FROM estructura WHERE clase = 'fisica'
)
SELECT table_name, column_name, value AS bad_value, count(*) AS violations
FROM coded
WHERE value IS NOT NULL AND NOT list_contains(allowed, value)
GROUP BY ALL
