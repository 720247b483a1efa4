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
SELECT o.nombre_obra, concat(a.nombre_artista, ' ', a.apellido_artista) AS artista,
       m.nombre AS museo, s.nombre AS estructura_fisica, r.nombre_sala AS sala
FROM historico_obra_movimiento p
JOIN authorships a USING (id_obra)
JOIN obra o USING (id_obra)
JOIN museo m ON m.id_museo = p.id_museo_sala
JOIN estructura s
  ON NOT s.pendiente AND s.clase = 'fisica'
 AND s.id_museo = p.id_museo_sala AND s.id_estructura = p.id_estructura_fisica
JOIN sala_exposicion r
  ON r.id_museo = p.id_museo_sala AND r.id_estructura_fisica = p.id_estructura_fisica
 AND r.id_sala = p.id_sala
WHERE NOT p.pendiente AND p.fecha_fin IS NULL AND p.destacada = 'si'
