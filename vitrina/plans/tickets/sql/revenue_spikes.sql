WITH days AS (
    SELECT id_museo, fecha_hora_ticket AS fecha, count(*) AS n_tickets,
           CAST(sum(precio) AS DECIMAL(28, 2)) AS total_ingresos
    FROM ticket
    GROUP BY ALL
)
SELECT d.*, list_sort(list(e.total_ingresos))[(count(*) + 1) // 2] AS usual
FROM days d
JOIN days e ON e.id_museo = d.id_museo AND d.fecha - e.fecha IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY d.id_museo, d.fecha, d.n_tickets, d.total_ingresos
HAVING count(*) >= 4 AND usual > 0 AND d.total_ingresos > 3 * usual
