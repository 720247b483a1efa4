WITH requests AS (
    SELECT 'historico_empleado' AS table_name, seq,
           id_empleado IS NULL OR id_museo IS NULL OR id_estructura_org IS NULL
               OR fecha_inicio IS NULL AS incomplete,
           (SELECT min(seq) FROM historico_empleado
            WHERE id_empleado = r.id_empleado AND id_museo = r.id_museo
              AND id_estructura_org = r.id_estructura_org AND fecha_inicio = r.fecha_inicio
              AND (NOT pendiente OR seq < r.seq)) AS duplicate_of
    FROM historico_empleado r
    WHERE pendiente
    UNION ALL
    SELECT 'historico_obra_movimiento', seq, id_obra IS NULL,
           (SELECT min(seq) FROM historico_obra_movimiento
            WHERE id_obra = r.id_obra
              AND id_historico_obra_movimiento = r.id_historico_obra_movimiento
              AND (NOT pendiente OR seq < r.seq))
    FROM historico_obra_movimiento r
    WHERE pendiente
)
SELECT table_name, seq,
       CASE WHEN incomplete THEN 'required' WHEN duplicate_of IS NOT NULL THEN 'duplicate_key' END
           AS reject_code,
       duplicate_of
FROM requests
