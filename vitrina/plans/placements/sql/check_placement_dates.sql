WITH checked AS (
    SELECT *, CASE WHEN fecha_fin IS NOT NULL AND orden_recomendado IS NOT NULL THEN 'rank_on_closed'
                   WHEN fecha_fin <= fecha_inicio THEN 'end_not_after_start' END AS own_fault
    FROM historico_obra_movimiento
),
requests AS (
    SELECT *, (SELECT max(fecha_inicio) FROM checked
               WHERE id_obra = r.id_obra
                 AND (NOT pendiente OR seq < r.seq AND own_fault IS NULL)) AS latest_start
    FROM checked r
    WHERE pendiente
)
SELECT seq, id_obra, latest_start,
       coalesce(own_fault, if(fecha_inicio <= latest_start, 'start_not_latest', NULL)) AS reject_code
FROM requests
