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
SELECT p.id_museo_sala AS id_museo, p.id_sala, p.orden_recomendado AS orden, o.nombre_obra,
       concat(a.nombre_artista, ' ', a.apellido_artista) AS artista, p.destacada
FROM historico_obra_movimiento p
JOIN authorships a USING (id_obra)
JOIN obra o USING (id_obra)
WHERE NOT p.pendiente AND p.fecha_fin IS NULL
  AND p.id_museo_sala IS NOT NULL AND p.id_sala IS NOT NULL
ORDER BY id_museo, id_sala, orden NULLS LAST
