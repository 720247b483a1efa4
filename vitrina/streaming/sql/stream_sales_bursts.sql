WITH moments AS (
    SELECT id_museo, fecha_hora_ticket AS moment, count(DISTINCT seq) AS n,
           lag(fecha_hora_ticket) OVER (PARTITION BY id_museo ORDER BY fecha_hora_ticket) AS earlier
    FROM solicitud_ticket
    WHERE id_museo IS NOT NULL AND fecha_hora_ticket IS NOT NULL
    GROUP BY id_museo, fecha_hora_ticket
),
numbered AS (
    SELECT *, count(*) FILTER (moment > earlier + INTERVAL 10 MINUTE)
                  OVER (PARTITION BY id_museo ORDER BY moment) AS burst
    FROM moments
)
SELECT id_museo, min(moment) AS first_at, max(moment) AS last_at, sum(n)::BIGINT AS n_requests
FROM numbered
GROUP BY id_museo, burst
