SELECT seq, id_museo_coleccion, orden_recomendado AS old_rank,
       least(row_number() OVER (museum ORDER BY orden_recomendado NULLS LAST,
                                id_historico_obra_movimiento NULLS LAST, seq),
             coalesce(max(orden_recomendado) OVER museum, 0) + 1) AS orden_recomendado
FROM historico_obra_movimiento
WHERE NOT pendiente AND id_museo_coleccion IS NOT NULL
WINDOW museum AS (PARTITION BY id_museo_coleccion)
