WITH RECURSIVE events AS (
    SELECT *, fecha_inicio_evento AS ini, fecha_fin_evento AS fin FROM evento
),
requests AS (
    SELECT seq, id_museo, ini, fin, row_number() OVER (PARTITION BY id_museo ORDER BY seq) AS turn,
           CASE WHEN length(nombre_evento) > 150 OR length(institucion_educativa) > 150
                    THEN 'too_long'
                WHEN ini = fin THEN 'too_short'
                WHEN id_museo IS NULL OR fin - ini IS NULL OR nombre_evento IS NULL THEN 'required'
                WHEN id_museo NOT IN (SELECT id_museo FROM museo) THEN 'orphan' END AS own_fault
    FROM events
    WHERE pendiente AND id_evento IS NULL
),
turns AS (
    SELECT id_museo, 0::BIGINT AS turn, NULL::BIGINT AS seq, NULL::VARCHAR AS reject_code,
           (SELECT coalesce(list([ini, fin]), []) FROM events
            WHERE NOT pendiente AND id_museo = r.id_museo) AS calendar
    FROM requests r
    WHERE turn = 1
    UNION ALL
    SELECT r.id_museo, r.turn, r.seq,
           CASE WHEN fin < ini THEN 'end_before_start'
                WHEN len(list_filter(calendar, lambda e:
                         ini BETWEEN e[1] AND e[2] OR fin BETWEEN e[1] AND e[2]
                         OR e[1] BETWEEN ini AND fin OR e[2] BETWEEN ini AND fin)) > 0
                    THEN 'overlap'
                ELSE own_fault END AS verdict,
           if(verdict IS NULL, list_append(calendar, [ini, fin]), calendar)
    FROM turns t
    JOIN requests r ON r.id_museo IS NOT DISTINCT FROM t.id_museo AND r.turn = t.turn + 1
)
SELECT seq, id_museo, reject_code,
       CASE WHEN reject_code IS NULL
            THEN (SELECT coalesce(max(id_evento), 0) FROM evento WHERE NOT pendiente)
                 + row_number() OVER (PARTITION BY reject_code ORDER BY seq) END AS id_evento
FROM turns
WHERE turn > 0
