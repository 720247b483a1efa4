WITH hung AS (
    SELECT p.*, unnest(o.artistas).id_artista AS artist
    FROM historico_obra_movimiento p
    JOIN obra o USING (id_obra)
    WHERE NOT p.pendiente AND NOT o.pendiente AND p.fecha_inicio IS NOT NULL
)
SELECT a.artist AS artista_a, b.artist AS artista_b,
       count(DISTINCT (id_museo_sala, id_estructura_fisica, id_sala)) AS n_salas,
       count(DISTINCT id_museo_sala) AS n_museos,
       min(greatest(a.fecha_inicio, b.fecha_inicio)) AS first_day
FROM hung a
JOIN hung b USING (id_museo_sala, id_estructura_fisica, id_sala)
WHERE a.artist < b.artist AND a.id_obra <> b.id_obra
  AND (greatest(a.fecha_inicio, b.fecha_inicio) >= least(a.fecha_fin, b.fecha_fin)) IS NOT TRUE
GROUP BY a.artist, b.artist
HAVING n_salas >= 2
