WITH requests AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 30 MINUTE, fecha_hora_ticket) AS half_hour
    FROM solicitud_ticket
    WHERE id_museo IS NOT NULL AND fecha_hora_ticket IS NOT NULL
)
SELECT id_museo, window_start, count(*) AS n_requests,
       count(*) FILTER (tipo_ticket IN ('niño', 'tercera edad')) AS n_reduced
FROM (SELECT *, unnest([half_hour, half_hour - INTERVAL 30 MINUTE]) AS window_start FROM requests)
GROUP BY ALL
