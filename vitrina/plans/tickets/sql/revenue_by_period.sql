SELECT id_museo, fecha_hora_ticket AS periodo, CAST(sum(precio) AS DECIMAL(28, 2)) AS total_ingresos
FROM ticket
WHERE year(fecha_hora_ticket) = 2025
GROUP BY ALL
ORDER BY id_museo, periodo
