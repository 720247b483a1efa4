WITH views AS (
    SELECT 'dia' AS modo, id_museo, fecha_hora_ticket AS periodo, precio
    FROM ticket WHERE fecha_hora_ticket = DATE '2025-07-01'
    UNION ALL
    SELECT 'mes', id_museo, fecha_hora_ticket, precio
    FROM ticket WHERE year(fecha_hora_ticket) = 2025 AND month(fecha_hora_ticket) = 7
    UNION ALL
    SELECT 'año', id_museo, date_trunc('month', fecha_hora_ticket)::DATE, precio
    FROM ticket WHERE year(fecha_hora_ticket) = 2025
)
SELECT modo, id_museo, periodo, CAST(sum(precio) AS DECIMAL(28, 2)) AS total_ingresos
FROM views
GROUP BY ALL
