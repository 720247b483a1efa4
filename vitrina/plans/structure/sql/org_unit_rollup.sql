WITH RECURSIVE units AS (
    SELECT *,
           (SELECT count(*) FROM historico_empleado WHERE NOT pendiente AND fecha_fin IS NULL
            AND id_museo = u.id_museo AND id_estructura_org = u.id_estructura) AS stints,
           (SELECT count(*) FROM coleccion_permanente WHERE NOT pendiente
            AND id_museo = u.id_museo AND id_estructura_org = u.id_estructura) AS collections
    FROM estructura u
    WHERE NOT pendiente AND clase = 'organizacional'
),
subtrees AS (
    SELECT id_estructura AS top, id_museo AS top_museum, id_estructura, id_museo, stints, collections
    FROM units
    UNION
    SELECT top, top_museum, u.id_estructura, u.id_museo, u.stints, u.collections
    FROM subtrees s
    JOIN units u ON u.id_jerarquia_museo = s.id_museo AND u.id_jerarquia_estructura = s.id_estructura
)
SELECT top AS id_estructura, top_museum AS id_museo, count(*) AS n_units,
       sum(stints)::BIGINT AS n_stints, sum(collections)::BIGINT AS n_colecciones
FROM subtrees
GROUP BY top, top_museum
