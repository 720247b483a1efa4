WITH sales AS (
    SELECT unnest(['museo', 'ciudad', 'pais', 'total']) AS level, *
    FROM ticket
    JOIN museo USING (id_museo)
)
SELECT level, year(fecha_hora_ticket)::INTEGER AS anio, if(level = 'total', NULL, pais) AS pais,
       if(level IN ('museo', 'ciudad'), ciudad, NULL) AS ciudad,
       if(level = 'museo', id_museo, NULL) AS id_museo, count(*) AS n_tickets,
       CAST(sum(precio) AS DECIMAL(28, 2)) AS total_ingresos
FROM sales
GROUP BY ALL
