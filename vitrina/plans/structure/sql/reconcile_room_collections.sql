WITH entries AS (
    SELECT id_museo AS id_museo_sala, id_estructura_fisica, id_sala, id_museo_coleccion,
           id_estructura_org, id_coleccion, orden_recorrido, NULL AS id_obra, true AS listed
    FROM sala_exposicion
    UNION ALL
    SELECT id_museo_sala, id_estructura_fisica, id_sala, id_museo_coleccion,
           id_estructura_org, id_coleccion, orden_recorrido, NULL, true
    FROM sala_coleccion WHERE NOT pendiente
    UNION ALL
    SELECT id_museo_sala, id_estructura_fisica, id_sala, id_museo_coleccion,
           id_estructura_org_coleccion, id_coleccion, NULL, id_obra, false
    FROM historico_obra_movimiento WHERE NOT pendiente AND fecha_fin IS NULL
)
SELECT e.id_museo_sala, e.id_estructura_fisica, e.id_sala, e.id_museo_coleccion,
       e.id_estructura_org, e.id_coleccion, r.nombre_sala, c.nombre_coleccion,
       min(e.orden_recorrido) AS orden_recorrido, count(DISTINCT id_obra) AS n_obras,
       CASE WHEN NOT bool_or(listed) THEN 'unlisted'
            WHEN count(id_obra) = 0 THEN 'empty' ELSE 'shown' END AS status
FROM (FROM entries WHERE COLUMNS(* EXCLUDE (orden_recorrido, id_obra)) IS NOT NULL) e
LEFT JOIN sala_exposicion r ON r.id_museo = e.id_museo_sala
 AND r.id_estructura_fisica = e.id_estructura_fisica AND r.id_sala = e.id_sala
LEFT JOIN coleccion_permanente c ON NOT c.pendiente AND c.id_museo = e.id_museo_coleccion
 AND c.id_estructura_org = e.id_estructura_org AND c.id_coleccion = e.id_coleccion
GROUP BY ALL
