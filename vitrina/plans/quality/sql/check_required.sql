WITH requests (table_name, row_id, clase, required) AS (
    SELECT 'solicitud_ticket', seq, NULL,
           to_json(struct_pack(id_museo, tipo_ticket, fecha_hora_ticket))
    FROM solicitud_ticket
    UNION
    SELECT 'evento', seq, NULL,
           to_json(struct_pack(id_museo, fecha_inicio_evento, fecha_fin_evento, nombre_evento))
    FROM evento WHERE pendiente
    UNION
    SELECT 'obra', id_obra, NULL,
           to_json(struct_pack(nombre_obra, fecha_periodo, tipo_obra, dimensiones,
                               estilo_descripcion, descripcion_materiales_tecnicas))
    FROM obra WHERE pendiente
    UNION
    SELECT 'historico_obra_movimiento', seq, NULL,
           to_json(struct_pack(id_obra, fecha_inicio, tipo_obtencion, destacada, id_museo_sala,
                               id_estructura_fisica, id_sala, id_museo_coleccion,
                               id_estructura_org_coleccion, id_coleccion, id_museo_empleado,
                               id_estructura_org_empleado, id_empleado, fecha_inicio_empleado,
                               valor_obra))
    FROM historico_obra_movimiento WHERE pendiente
    UNION
    SELECT 'historico_mantenimiento_realizado', id_historico_mant_re, NULL,
           to_json(struct_pack(id_obra, id_historico_obra_movimiento, id_mantenimiento_obra,
                               fecha_inicio, observaciones, id_empleado, id_museo,
                               id_estructura_org))
    FROM historico_mantenimiento_realizado WHERE pendiente
    UNION
    SELECT 'empleado_profesional', id_empleado_prof, NULL,
           to_json(struct_pack(primer_nombre, primer_apellido, segundo_apellido, fecha_nacimiento,
                               doc_identidad))
    FROM empleado_profesional WHERE pendiente
    UNION
    SELECT 'historico_empleado', seq, NULL,
           to_json(struct_pack(id_empleado, id_museo, id_estructura_org, fecha_inicio, rol_empleado))
    FROM historico_empleado WHERE pendiente
    UNION
    SELECT 'estructura', id_estructura, clase,
           if(clase = 'organizacional', to_json(struct_pack(id_museo, nombre, nivel, tipo)),
              to_json(struct_pack(id_museo, nombre)))
    FROM estructura WHERE pendiente
    UNION
    SELECT 'coleccion_permanente', id_coleccion, NULL,
           to_json(struct_pack(id_museo, id_estructura_org, nombre_coleccion,
                               descripcion_caracteristica, palabra_clave, orden_recorrido))
    FROM coleccion_permanente WHERE pendiente
)
SELECT table_name, row_id, clase, string_agg(name, ',' ORDER BY name) AS missing
FROM (SELECT *, unnest(json_keys(required)) AS name FROM requests)
WHERE json_type(required, '$.' || name) = 'NULL'
GROUP BY ALL
