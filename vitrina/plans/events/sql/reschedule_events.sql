WITH RECURSIVE events AS (
    SELECT seq, id_museo, id_evento, fecha_inicio_evento AS ini, fecha_fin_evento AS fin, pendiente
    FROM evento
),
changes AS (
    SELECT *, row_number() OVER (PARTITION BY id_museo ORDER BY seq) AS turn,
           (SELECT max(seq) FROM events
            WHERE NOT pendiente AND id_museo = c.id_museo AND id_evento = c.id_evento) AS target
    FROM events c
    WHERE pendiente AND id_evento IS NOT NULL
),
turns AS (
    SELECT id_museo, 0::BIGINT AS turn, NULL::BIGINT AS seq, NULL::VARCHAR AS reject_code,
           (SELECT list({'id': seq, 'ini': ini, 'fin': fin}) FROM events
            WHERE NOT pendiente AND id_museo = c.id_museo) AS calendar
    FROM changes c
    WHERE turn = 1
    UNION ALL
    SELECT c.id_museo, c.turn, c.seq,
           CASE WHEN target IS NULL THEN 'event_missing'
                WHEN ini >= fin THEN 'too_short'
                WHEN len(list_filter(calendar, lambda e: e.id <> target AND (
                         ini BETWEEN e.ini AND e.fin OR fin BETWEEN e.ini AND e.fin
                         OR e.ini BETWEEN ini AND fin))) > 0 THEN 'overlap'
                WHEN ini IS NULL OR fin IS NULL THEN 'required' END AS verdict,
           if(verdict IS NULL,
              list_append(list_filter(calendar, lambda e: e.id <> target),
                          {'id': target, 'ini': ini, 'fin': fin}),
              calendar)
    FROM turns t
    JOIN changes c ON c.id_museo IS NOT DISTINCT FROM t.id_museo AND c.turn = t.turn + 1
),
verdicts AS (
    SELECT changes.*, reject_code FROM changes JOIN turns USING (seq)
)
SELECT e.seq, e.id_museo, e.id_evento, NULL AS reject_code,
       coalesce(max_by(v.ini, v.seq), e.ini) AS fecha_inicio_evento,
       coalesce(max_by(v.fin, v.seq), e.fin) AS fecha_fin_evento
FROM events e
LEFT JOIN verdicts v ON v.target = e.seq AND v.reject_code IS NULL
WHERE NOT e.pendiente
GROUP BY e.seq, e.id_museo, e.id_evento, e.ini, e.fin
UNION ALL
SELECT seq, id_museo, id_evento, reject_code, ini, fin FROM verdicts
