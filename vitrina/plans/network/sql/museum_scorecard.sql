WITH cards AS (
    SELECT id_museo, nombre, pais,
           (SELECT CAST(coalesce(sum(precio), 0) AS DECIMAL(28, 2)) FROM ticket
            WHERE id_museo = m.id_museo AND year(fecha_hora_ticket) = 2025) AS total_ingresos,
           (SELECT count(*) FROM ticket
            WHERE id_museo = m.id_museo AND year(fecha_hora_ticket) = 2025)
           + (SELECT coalesce(sum(cantidad_asistentes), 0)::BIGINT FROM evento
              WHERE NOT pendiente AND id_museo = m.id_museo AND year(fecha_inicio_evento) = 2025)
               AS total_visitas,
           (SELECT count(DISTINCT id_obra) FROM historico_obra_movimiento
            WHERE NOT pendiente AND fecha_fin IS NULL AND id_museo_sala = m.id_museo) AS n_obras,
           (SELECT count(DISTINCT id_empleado) FROM historico_empleado
            WHERE NOT pendiente AND fecha_fin IS NULL AND id_museo = m.id_museo) AS n_empleados
    FROM museo m
)
SELECT *, rank() OVER (PARTITION BY pais ORDER BY total_visitas DESC) AS rank_in_country,
       rank() OVER (ORDER BY total_visitas DESC) AS rank_overall
FROM cards
