WITH linked AS (
    SELECT seq, id_obra, fecha_fin, lead(seq) OVER history AS next_seq,
           lead(fecha_inicio) OVER history AS next_start
    FROM historico_obra_movimiento
    WHERE NOT pendiente AND id_obra IS NOT NULL AND fecha_inicio IS NOT NULL
    WINDOW history AS (PARTITION BY id_obra ORDER BY fecha_inicio, seq)
)
SELECT seq, id_obra, next_seq,
       CASE WHEN fecha_fin < next_start THEN 'gap' WHEN fecha_fin > next_start THEN 'overlap'
            ELSE 'left_open' END AS issue,
       abs(fecha_fin - next_start)::INTEGER AS n_days
FROM linked
WHERE next_seq IS NOT NULL AND fecha_fin IS DISTINCT FROM next_start
