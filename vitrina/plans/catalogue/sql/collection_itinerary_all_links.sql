WITH links AS (
    SELECT id_museo, id_estructura_fisica, id_sala,
           id_museo_coleccion, id_estructura_org, id_coleccion, orden_recorrido
    FROM sala_exposicion
    UNION ALL
    SELECT id_museo_sala, id_estructura_fisica, id_sala,
           id_museo_coleccion, id_estructura_org, id_coleccion, orden_recorrido
    FROM sala_coleccion
    WHERE NOT pendiente
)
SELECT DISTINCT c.nombre_coleccion, c.descripcion_caracteristica,
       c.orden_recorrido AS orden_recorrido_coleccion, r.nombre_sala,
       l.orden_recorrido AS orden_recorrido_sala, m.nombre
FROM links l
JOIN sala_exposicion r USING (id_museo, id_estructura_fisica, id_sala)
JOIN museo m USING (id_museo)
JOIN coleccion_permanente c
  ON c.id_museo = l.id_museo_coleccion AND c.id_estructura_org = l.id_estructura_org
 AND c.id_coleccion = l.id_coleccion
WHERE NOT c.pendiente AND contains(lower(m.nombre), 'arte')
ORDER BY orden_recorrido_coleccion NULLS LAST, orden_recorrido_sala NULLS LAST
