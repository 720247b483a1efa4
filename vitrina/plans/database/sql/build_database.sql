WITH employees AS (
-- DuckDB also accepts trailing commas, NaN and Infinity, which are not JSON.
    SELECT *, CASE WHEN json_valid(formaciones) AND regexp_matches(formaciones, '^\s*\[')
                    AND NOT regexp_matches(regexp_replace(formaciones, '"([^"\\]|\\.)*"', '0', 'g'),
                                           '(?i),\s*[\]}]|nan|inf')
                   THEN json_extract(formaciones, '$[*]') END AS elements
    FROM empleado_profesional
    WHERE NOT pendiente
),
credits AS (
    SELECT DISTINCT id_obra, unnest(artistas).id_artista AS id_artista FROM obra WHERE NOT pendiente
),
written (table_name, present) AS (
    SELECT 'museo', true FROM museo
    UNION ALL SELECT 'horario', unnest(horario) IS NOT NULL FROM museo
    UNION ALL SELECT 'tipo_ticket_historico', unnest(tarifas) IS NOT NULL FROM museo
    UNION ALL SELECT 'lugar', pais IS NOT NULL FROM museo GROUP BY pais
    UNION ALL SELECT 'lugar', true FROM museo GROUP BY pais, ciudad
    UNION ALL SELECT 'ticket', true FROM ticket
    UNION ALL SELECT 'evento', NOT pendiente FROM evento
    UNION ALL SELECT 'obra', NOT pendiente FROM obra
    UNION ALL SELECT 'artista', id_artista IS NOT NULL FROM credits GROUP BY id_artista
    UNION ALL SELECT 'art_obra', id_artista IS NOT NULL FROM credits
    UNION ALL SELECT 'historico_obra_movimiento', NOT pendiente FROM historico_obra_movimiento
    UNION ALL SELECT 'mantenimiento_obra', unnest(planes) IS NOT NULL
              FROM historico_obra_movimiento WHERE NOT pendiente
    UNION ALL SELECT 'historico_mantenimiento_realizado', NOT pendiente
              FROM (SELECT DISTINCT * FROM historico_mantenimiento_realizado)
    UNION ALL SELECT 'empleado_profesional', true FROM employees
    UNION ALL SELECT 'emp_idi', unnest(list_distinct(idiomas)) IS NOT NULL FROM employees
    UNION ALL SELECT 'formacion_profesional', json_type(unnest(elements)) = 'OBJECT' FROM employees
    UNION ALL SELECT 'historico_empleado', NOT pendiente FROM historico_empleado
    UNION ALL SELECT 'estructura_' || clase, NOT pendiente FROM estructura
    UNION ALL SELECT 'sala_exposicion', true FROM sala_exposicion
    UNION ALL SELECT 'hist_cierre', fecha_ini_cierre IS NOT NULL FROM sala_exposicion
    UNION ALL SELECT 'col_sal', id_coleccion IS NOT NULL FROM sala_exposicion
    UNION ALL SELECT 'coleccion_permanente', NOT pendiente FROM coleccion_permanente
)
SELECT table_name, count(*) FILTER (present) AS n_rows
FROM unnest(['museo', 'horario', 'tipo_ticket_historico', 'lugar', 'ticket', 'evento', 'obra',
             'artista', 'art_obra', 'historico_obra_movimiento', 'mantenimiento_obra',
             'historico_mantenimiento_realizado', 'empleado_profesional', 'emp_idi',
             'formacion_profesional', 'historico_empleado', 'estructura_organizacional',
             'estructura_fisica', 'sala_exposicion', 'hist_cierre', 'col_sal',
             'coleccion_permanente']) AS names (table_name)
LEFT JOIN written USING (table_name)
GROUP BY table_name
