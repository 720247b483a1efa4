SELECT seq, id_museo, id_evento,
       (SELECT count(*) FROM ticket WHERE id_museo = e.id_museo
        AND fecha_hora_ticket BETWEEN fecha_inicio_evento AND fecha_fin_evento) AS n_tickets,
       (SELECT CAST(coalesce(sum(precio), 0) AS DECIMAL(28, 2)) FROM ticket
        WHERE id_museo = e.id_museo
        AND fecha_hora_ticket BETWEEN fecha_inicio_evento AND fecha_fin_evento) AS total_ingresos,
       (SELECT count(*) FROM ticket WHERE id_museo = e.id_museo
        AND fecha_hora_ticket + 28 BETWEEN fecha_inicio_evento AND fecha_fin_evento)
           AS n_tickets_before,
       cantidad_asistentes * CAST(costo_persona AS DECIMAL(38, 2)) AS ingresos_evento
FROM evento e
WHERE NOT pendiente
