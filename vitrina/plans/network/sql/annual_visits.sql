WITH visits AS (
    SELECT id_museo, year(fecha_hora_ticket) AS anio, 1 AS n FROM ticket
    UNION ALL
    SELECT id_museo, year(fecha_inicio_evento), cantidad_asistentes FROM evento
    WHERE NOT pendiente AND fecha_inicio_evento IS NOT NULL
)
SELECT id_museo, anio::INTEGER AS anio, coalesce(sum(n), 0)::BIGINT AS total_visitas
FROM (SELECT id_museo, unnest((SELECT list(DISTINCT anio) FROM visits)) AS anio FROM museo)
LEFT JOIN visits USING (id_museo, anio)
GROUP BY ALL
