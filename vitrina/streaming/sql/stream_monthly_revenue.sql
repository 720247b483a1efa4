SELECT id_museo, date_trunc('month', fecha_hora_ticket)::DATE AS periodo, tipo_ticket,
       count(*) AS n_tickets, CAST(sum(precio) AS DECIMAL(28, 2)) AS total_ingresos
FROM ticket
GROUP BY ALL
