WITH RECURSIVE stops AS (
    SELECT *, lag(id_museo_sala) OVER (PARTITION BY id_obra ORDER BY fecha_inicio, seq) AS from_museo,
           id_museo_sala AS to_museo
    FROM historico_obra_movimiento
    WHERE NOT pendiente AND id_obra IS NOT NULL
      AND fecha_inicio IS NOT NULL AND id_museo_sala IS NOT NULL
),
links AS (
    SELECT DISTINCT unnest([from_museo, to_museo]) AS here, unnest([to_museo, from_museo]) AS there
    FROM stops
    WHERE from_museo IN (SELECT id_museo FROM museo) AND to_museo IN (SELECT id_museo FROM museo)
),
reach AS (
    SELECT id_museo, id_museo AS here FROM museo
    UNION
    SELECT id_museo, there FROM reach JOIN links USING (here)
)
SELECT id_museo, min(here) AS group_id, count(*) AS group_size FROM reach GROUP BY id_museo
