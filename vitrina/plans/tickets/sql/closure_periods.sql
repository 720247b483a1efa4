WITH closures AS (
    SELECT id_museo, fecha_ini_cierre AS ini, fecha_fin_cierre AS fin
    FROM sala_exposicion
    WHERE fecha_ini_cierre <= coalesce(fecha_fin_cierre, fecha_ini_cierre)
),
openings AS (
    SELECT DISTINCT id_museo, ini AS desde
    FROM closures c
    WHERE NOT EXISTS (SELECT 1 FROM closures
                      WHERE id_museo = c.id_museo AND c.ini - 1 BETWEEN ini AND coalesce(fin, c.ini))
),
periods AS (
    SELECT c.id_museo, desde, if(count(fin) = count(*), max(fin), NULL) AS hasta,
           count(*) AS n_salas
    FROM closures c
    ASOF JOIN openings o ON o.id_museo = c.id_museo AND c.ini >= o.desde
    GROUP BY c.id_museo, desde
)
SELECT *, (SELECT count(DISTINCT seq) FROM solicitud_ticket
           WHERE id_museo = p.id_museo AND fecha_hora_ticket::DATE >= desde
             AND (hasta IS NULL OR fecha_hora_ticket::DATE <= hasta)) AS n_requests
FROM periods p
