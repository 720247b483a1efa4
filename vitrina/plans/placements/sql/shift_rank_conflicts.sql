WITH ranks AS (
    SELECT seq, pendiente, id_museo_coleccion AS museum, id_obra, orden_recomendado AS k
    FROM historico_obra_movimiento
),
stored AS (
    SELECT * FROM ranks WHERE NOT pendiente
),
run_ends AS (
    SELECT * FROM stored s
    WHERE NOT EXISTS (SELECT 1 FROM stored
                      WHERE museum = s.museum AND id_obra = s.id_obra AND k = s.k + 1)
),
conflicts AS (
    SELECT *, (SELECT min(k) FROM run_ends
               WHERE museum = r.museum AND id_obra = r.id_obra AND k >= r.k) AS run_end
    FROM ranks r
    WHERE pendiente
      AND EXISTS (SELECT 1 FROM stored WHERE museum = r.museum AND id_obra = r.id_obra AND k = r.k)
),
moved AS (
    SELECT c.seq, run_end, count(*) AS n,
           count(*) FILTER (s.id_obra = c.id_obra AND s.k <= run_end) AS twice
    FROM conflicts c
    JOIN stored s ON s.museum = c.museum AND s.k >= c.k
    GROUP BY c.seq, run_end
)
SELECT seq, run_end IS NOT NULL AS conflict, run_end, coalesce(twice, 0) AS n_moved_twice,
       coalesce(n - twice, 0) AS n_moved_once
FROM ranks
LEFT JOIN moved USING (seq)
WHERE pendiente
