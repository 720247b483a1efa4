WITH hours AS (
    SELECT id_museo, unnest(horario, recursive := true) FROM museo
),
prices AS (
    SELECT id_museo, unnest(tarifas, recursive := true) FROM museo
),
requests AS (
    SELECT DISTINCT seq, id_museo, tipo_ticket, CAST(fecha_hora_ticket AS DATE) AS fecha,
           epoch_us(fecha_hora_ticket) - epoch_us(date_trunc('day', fecha_hora_ticket)) AS micros
    FROM solicitud_ticket
),
priced AS (
    SELECT *, (SELECT precio FROM prices p
               WHERE p.id_museo = r.id_museo AND p.tipo_ticket = r.tipo_ticket
                 AND precio IS NOT NULL AND fecha_inicio <= fecha
                 AND (fecha_fin IS NULL OR fecha_fin >= fecha)
               ORDER BY fecha_inicio DESC, precio DESC LIMIT 1) AS list_price
    FROM requests r
),
verdicts AS (
    SELECT *, CASE
        WHEN NOT EXISTS (SELECT 1 FROM hours WHERE id_museo = r.id_museo AND dia = isodow(fecha))
            THEN 'no_schedule'
        WHEN NOT EXISTS (SELECT 1 FROM hours WHERE id_museo = r.id_museo AND dia = isodow(fecha)
                         AND micros BETWEEN hora_apertura AND hora_cierre)
            THEN 'outside_hours'
        WHEN EXISTS (SELECT 1 FROM sala_exposicion WHERE id_museo = r.id_museo
                     AND fecha BETWEEN fecha_ini_cierre AND coalesce(fecha_fin_cierre, fecha))
            THEN 'closed'
        WHEN list_price IS NULL THEN 'no_price' END AS reject_code
    FROM priced r
)
SELECT seq, id_museo, tipo_ticket, fecha, reject_code,
       CASE WHEN reject_code IS NULL THEN list_price END AS precio,
       CASE WHEN reject_code IS NULL
            THEN (SELECT coalesce(max(id_ticket), 0) FROM ticket)
                 + row_number() OVER (PARTITION BY reject_code ORDER BY seq) END AS id_ticket
FROM verdicts
