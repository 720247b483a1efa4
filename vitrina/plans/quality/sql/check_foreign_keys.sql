WITH maintenance AS (
    SELECT DISTINCT * FROM historico_mantenimiento_realizado
),
held (target_table, parts) AS (
    SELECT 'museo', json_array(id_museo) FROM museo
    UNION SELECT 'obra', json_array(id_obra) FROM obra WHERE NOT pendiente
    UNION SELECT 'sala_exposicion', json_array(id_museo, id_estructura_fisica, id_sala)
          FROM sala_exposicion
    UNION SELECT 'coleccion_permanente', json_array(id_museo, id_estructura_org, id_coleccion)
          FROM coleccion_permanente WHERE NOT pendiente
    UNION SELECT 'empleado_profesional', json_array(id_empleado_prof)
          FROM empleado_profesional WHERE NOT pendiente
    UNION SELECT 'estructura', json_array(clase, id_museo, id_estructura)
          FROM estructura WHERE NOT pendiente
    UNION SELECT 'historico_empleado',
                 json_array(id_empleado, id_museo, id_estructura_org, fecha_inicio)
          FROM historico_empleado WHERE NOT pendiente
    UNION SELECT 'historico_obra_movimiento',
                 json_array(id_obra, id_historico_obra_movimiento,
                            unnest(planes).id_mantenimiento_obra)
          FROM historico_obra_movimiento WHERE NOT pendiente
),
named (table_name, row_id, target_table, parts) AS (
    SELECT 'ticket', id_ticket, 'museo', json_array(id_museo) FROM ticket
    UNION ALL
    SELECT DISTINCT 'solicitud_ticket', seq, 'museo', json_array(id_museo) FROM solicitud_ticket
    UNION ALL
    SELECT 'evento', seq, 'museo', json_array(id_museo) FROM evento
    UNION ALL
    SELECT 'historico_obra_movimiento', seq,
           unnest(['obra', 'sala_exposicion', 'coleccion_permanente', 'historico_empleado']),
           unnest([json_array(id_obra),
                   json_array(id_museo_sala, id_estructura_fisica, id_sala),
                   json_array(id_museo_coleccion, id_estructura_org_coleccion, id_coleccion),
                   json_array(id_empleado, id_museo_empleado, id_estructura_org_empleado,
                              fecha_inicio_empleado)])
    FROM historico_obra_movimiento
    UNION ALL
    SELECT 'historico_mantenimiento_realizado', id_historico_mant_re,
           unnest(['historico_obra_movimiento', 'historico_empleado']),
           unnest([json_array(id_obra, id_historico_obra_movimiento, id_mantenimiento_obra),
                   json_array(id_empleado, id_museo, id_estructura_org, fecha_inicio_hist_empleado)])
    FROM maintenance
    UNION ALL
    SELECT 'historico_empleado', seq, unnest(['empleado_profesional', 'estructura']),
           unnest([json_array(id_empleado),
                   json_array('organizacional', id_museo, id_estructura_org)])
    FROM historico_empleado
    UNION ALL
    SELECT 'estructura', id_estructura, unnest(['museo', 'estructura']),
           unnest([json_array(id_museo),
                   json_array(clase, id_jerarquia_museo, id_jerarquia_estructura)])
    FROM estructura
    UNION ALL
    SELECT 'sala_exposicion', id_sala, unnest(['estructura', 'coleccion_permanente']),
           unnest([json_array('fisica', id_museo, id_estructura_fisica),
                   json_array(id_museo_coleccion, id_estructura_org, id_coleccion)])
    FROM sala_exposicion
    UNION ALL
    SELECT 'coleccion_permanente', id_coleccion, 'estructura',
           json_array('organizacional', id_museo, id_estructura_org)
    FROM coleccion_permanente
)
SELECT table_name, row_id, target_table
FROM named
ANTI JOIN held USING (target_table, parts)
WHERE NOT json_contains(parts, 'null')
