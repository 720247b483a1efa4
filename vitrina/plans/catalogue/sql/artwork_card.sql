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
SELECT o.id_obra, o.nombre_obra, o.descripcion_materiales_tecnicas AS tecnica,
       CASE WHEN regexp_full_match(o.fecha_periodo, ' *[+-]?[0-9]{1,9} *')
            THEN CAST(trim(o.fecha_periodo) AS INTEGER) END AS ano_creacion,
       p.valor_obra AS valor, concat(a.nombre_artista, ' ', a.apellido_artista) AS artista,
       m.nombre AS museo, r.nombre_sala AS sala, s.nombre AS ubicacion_fisica,
       c.nombre_coleccion AS coleccion, p.destacada
FROM authorships a
JOIN obra o USING (id_obra)
LEFT JOIN historico_obra_movimiento p
       ON p.id_obra = o.id_obra AND NOT p.pendiente AND p.fecha_fin IS NULL
LEFT JOIN museo m ON m.id_museo = p.id_museo_sala
LEFT JOIN sala_exposicion r
       ON r.id_museo = p.id_museo_sala AND r.id_estructura_fisica = p.id_estructura_fisica
      AND r.id_sala = p.id_sala
LEFT JOIN estructura s
       ON NOT s.pendiente AND s.clase = 'fisica'
      AND s.id_museo = p.id_museo_sala AND s.id_estructura = p.id_estructura_fisica
LEFT JOIN coleccion_permanente c
       ON NOT c.pendiente AND c.id_museo = p.id_museo_coleccion
      AND c.id_estructura_org = p.id_estructura_org_coleccion AND c.id_coleccion = p.id_coleccion
