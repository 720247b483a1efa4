WITH entries AS (
    SELECT id_obra, unnest(artistas) AS artist, generate_subscripts(artistas, 1) AS entry_no
    FROM obra
    WHERE NOT pendiente
),
authorships AS (
    SELECT id_obra, artist.*
    FROM entries
    WHERE artist.id_artista IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_obra, artist.id_artista ORDER BY entry_no) = 1
)
SELECT o.id_obra, o.nombre_obra, o.tipo_obra, o.fecha_periodo, o.dimensiones, o.estilo_descripcion,
       o.descripcion_materiales_tecnicas,
       a.nombre_artista || ' ' || a.apellido_artista AS nombre_completo_artista, a.apodo_artista,
       p.fecha_inicio AS fecha_inicio_movimiento, p.fecha_fin AS fecha_fin_movimiento,
       p.tipo_obtencion, p.valor_obra, p.destacada, m.nombre AS nombre_museo, r.nombre_sala,
       c.nombre_coleccion, e.primer_nombre || ' ' || e.primer_apellido AS nombre_curador_responsable
FROM obra o
LEFT JOIN authorships a USING (id_obra)
LEFT JOIN historico_obra_movimiento p ON p.id_obra = o.id_obra AND NOT p.pendiente
LEFT JOIN museo m ON m.id_museo = p.id_museo_sala
LEFT JOIN sala_exposicion r ON r.id_museo = p.id_museo_sala AND r.id_sala = p.id_sala
LEFT JOIN coleccion_permanente c
       ON NOT c.pendiente AND c.id_museo = p.id_museo_coleccion AND c.id_coleccion = p.id_coleccion
LEFT JOIN historico_empleado s
       ON NOT s.pendiente AND s.id_empleado = p.id_empleado
      AND s.id_museo = p.id_museo_empleado AND s.fecha_inicio = p.fecha_inicio_empleado
LEFT JOIN empleado_profesional e ON NOT e.pendiente AND e.id_empleado_prof = s.id_empleado
WHERE NOT o.pendiente
ORDER BY o.id_obra, p.fecha_inicio DESC NULLS FIRST
