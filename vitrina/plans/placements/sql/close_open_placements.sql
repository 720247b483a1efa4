WITH stored AS (
    SELECT *, (SELECT min(fecha_inicio) FROM historico_obra_movimiento
               WHERE pendiente AND id_obra = p.id_obra AND p.fecha_fin IS NULL) AS moves_on
    FROM historico_obra_movimiento p
    WHERE NOT pendiente
)
SELECT 0 AS gap_days, seq, id_obra, coalesce(moves_on, fecha_fin) AS fecha_fin,
       if(moves_on IS NULL, orden_recomendado, NULL) AS orden_recomendado
FROM stored
UNION ALL
SELECT 1, seq, id_obra, coalesce(moves_on - 1, fecha_fin), orden_recomendado
FROM stored
