SELECT seq,
       coalesce(id_historico_obra_movimiento,
                (SELECT coalesce(max(id_historico_obra_movimiento), 0)
                 FROM historico_obra_movimiento WHERE NOT pendiente)
                + row_number() OVER (PARTITION BY id_historico_obra_movimiento ORDER BY seq))
           AS id_historico_obra_movimiento,
       id_historico_obra_movimiento IS NULL AS assigned
FROM historico_obra_movimiento
WHERE pendiente
