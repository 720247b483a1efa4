WITH RECURSIVE spaces AS (
    SELECT * FROM estructura WHERE NOT pendiente AND clase = 'fisica'
),
chains AS (
    SELECT id_museo, id_estructura AS id_estructura_fisica, [id_estructura] AS ids, direccion,
           coalesce(nombre, '') AS path, id_jerarquia_museo, id_jerarquia_estructura
    FROM spaces
    UNION ALL
    SELECT c.id_museo, c.id_estructura_fisica, list_append(c.ids, s.id_estructura), s.direccion,
           concat(s.nombre, ' > ', c.path), s.id_jerarquia_museo, s.id_jerarquia_estructura
    FROM chains c
    JOIN spaces s
      ON s.id_museo = c.id_jerarquia_museo AND s.id_estructura = c.id_jerarquia_estructura
    WHERE NOT list_contains(c.ids, s.id_estructura)
),
longest AS (
    SELECT * FROM chains QUALIFY len(ids) = max(len(ids)) OVER (PARTITION BY id_estructura_fisica)
)
SELECT id_museo, id_estructura_fisica, id_sala, coalesce(len(ids), 0)::INTEGER AS depth,
       ids[-1] AS root_id, direccion, path
FROM sala_exposicion
LEFT JOIN longest USING (id_museo, id_estructura_fisica)
