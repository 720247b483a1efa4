WITH hours AS (
    SELECT id_museo, unnest(horario, recursive := true) FROM museo
),
months AS (
    SELECT DISTINCT date_trunc('month', fecha_hora_ticket)::DATE AS mes FROM ticket
),
days AS (
    SELECT id_museo, mes, mes + unnest(range(day(last_day(mes))))::INTEGER AS fecha
    FROM (SELECT id_museo, unnest((SELECT list(mes) FROM months)) AS mes FROM museo)
),
marked AS (
    SELECT id_museo, mes,
           EXISTS (SELECT 1 FROM hours WHERE id_museo = d.id_museo AND dia = isodow(fecha)
                   AND hora_apertura <= hora_cierre) AS scheduled,
           EXISTS (SELECT 1 FROM sala_exposicion WHERE id_museo = d.id_museo
                   AND fecha BETWEEN fecha_ini_cierre AND coalesce(fecha_fin_cierre, fecha)) AS shut
    FROM days d
),
calendar AS (
    SELECT id_museo, mes, count(*) FILTER (scheduled AND NOT shut) AS days_open,
           count(*) FILTER (scheduled AND shut) AS days_lost
    FROM marked
    GROUP BY ALL
),
revenue AS (
    SELECT id_museo, date_trunc('month', fecha_hora_ticket)::DATE AS mes, sum(precio) AS taken
    FROM ticket
    GROUP BY ALL
)
SELECT calendar.*, CAST(coalesce(taken, 0) AS DECIMAL(28, 2)) AS total_ingresos,
       coalesce(taken, 0)::DOUBLE / nullif(days_open, 0) AS ingresos_por_dia
FROM calendar
LEFT JOIN revenue USING (id_museo, mes)
