SELECT id_museo, nombre AS nombre_museo,
       CAST(sum(precio) AS DECIMAL(28, 2)) AS ganancias_totales_por_ticket
FROM ticket
JOIN museo USING (id_museo)
GROUP BY ALL
