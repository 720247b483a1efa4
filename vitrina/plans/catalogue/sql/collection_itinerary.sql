SELECT DISTINCT c.nombre_coleccion, c.descripcion_caracteristica,
       c.orden_recorrido AS orden_recorrido_coleccion, r.nombre_sala,
       r.orden_recorrido AS orden_recorrido_sala, m.nombre
FROM sala_exposicion r
JOIN museo m USING (id_museo)
JOIN coleccion_permanente c
  ON c.id_museo = r.id_museo_coleccion AND c.id_estructura_org = r.id_estructura_org
 AND c.id_coleccion = r.id_coleccion
WHERE NOT c.pendiente AND contains(lower(m.nombre), 'arte')
ORDER BY orden_recorrido_coleccion NULLS LAST, orden_recorrido_sala NULLS LAST
