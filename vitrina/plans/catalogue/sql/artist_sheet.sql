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
SELECT a.id_artista, a.nombre_artista, a.apellido_artista, a.fecha_nacimiento, a.fecha_muerte,
       a.apodo_artista, a.descripcion_estilo_tecnicas, o.id_obra, o.nombre_obra, o.dimensiones,
       o.estilo_descripcion, c.nombre_coleccion, m.nombre AS nombre_museo
FROM authorships a
JOIN obra o USING (id_obra)
LEFT JOIN historico_obra_movimiento p
       ON p.id_obra = o.id_obra AND NOT p.pendiente AND p.fecha_fin IS NULL
LEFT JOIN museo m ON m.id_museo = p.id_museo_sala
LEFT JOIN coleccion_permanente c
       ON NOT c.pendiente AND c.id_museo = p.id_museo_coleccion AND c.id_coleccion = p.id_coleccion
ORDER BY a.id_artista, o.nombre_obra NULLS LAST
