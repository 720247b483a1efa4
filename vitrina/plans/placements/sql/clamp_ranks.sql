WITH requests AS (
    SELECT seq, id_museo_coleccion, orden_recomendado AS requested_rank,
           (SELECT max(orden_recomendado) FROM historico_obra_movimiento
            WHERE NOT pendiente AND id_museo_coleccion = r.id_museo_coleccion) AS highest
    FROM historico_obra_movimiento r
    WHERE pendiente
)
SELECT seq, id_museo_coleccion, requested_rank,
       CASE WHEN requested_rank > highest THEN highest + 1
            WHEN requested_rank IS NULL AND highest IS NULL THEN 1
            ELSE requested_rank END AS orden_recomendado
FROM requests
