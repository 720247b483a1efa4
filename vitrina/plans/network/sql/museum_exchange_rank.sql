WITH RECURSIVE stops AS (
    SELECT lag(id_museo_sala) OVER (PARTITION BY id_obra ORDER BY fecha_inicio, seq) AS id_museo,
           id_museo_sala AS receiver
    FROM historico_obra_movimiento
    WHERE NOT pendiente AND id_obra IS NOT NULL
      AND fecha_inicio IS NOT NULL AND id_museo_sala IS NOT NULL
),
receivers AS (
    SELECT id_museo, coalesce(
               (SELECT list(receiver) FROM stops WHERE id_museo = m.id_museo
                AND receiver <> id_museo AND receiver IN (SELECT id_museo FROM museo)),
               (SELECT list(id_museo) FROM museo)) AS museums
    FROM museo m
),
shares AS (
    SELECT id_museo, unnest(museums) AS receiver, 1 / len(museums) AS share FROM receivers
    UNION ALL
    SELECT id_museo, id_museo, 0 FROM museo
),
scores AS (
    SELECT 0 AS iteration, id_museo, 1 / (SELECT count(*) FROM museo) AS score FROM museo
    UNION ALL
    SELECT iteration + 1, receiver, 0.15 / (SELECT count(*) FROM museo) + 0.85 * sum(score * share)
    FROM scores
    JOIN shares USING (id_museo)
    WHERE iteration < 20
    GROUP BY iteration, receiver
)
SELECT id_museo, score FROM scores WHERE iteration = 20
