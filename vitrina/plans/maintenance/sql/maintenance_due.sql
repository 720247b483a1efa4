WITH plans AS (
    SELECT *, unnest(planes) AS plan, generate_subscripts(planes, 1)::INTEGER AS entry_no
    FROM historico_obra_movimiento
    WHERE NOT pendiente AND fecha_fin IS NULL
),
records AS (
    SELECT DISTINCT * FROM historico_mantenimiento_realizado
    WHERE NOT pendiente AND fecha_inicio <= DATE '2025-12-31'
),
due AS (
    SELECT p.seq, entry_no, p.id_obra, plan.id_mantenimiento_obra, count(r.fecha_inicio) AS n_done,
           max(r.fecha_inicio) AS last_done,
           CASE WHEN plan.frecuencia BETWEEN 1 AND 36500
                THEN coalesce(last_done, p.fecha_inicio) + plan.frecuencia::INTEGER END AS due_date
    FROM plans p
    LEFT JOIN records r
           ON r.id_obra = p.id_obra
          AND r.id_historico_obra_movimiento = p.id_historico_obra_movimiento
          AND r.id_mantenimiento_obra = plan.id_mantenimiento_obra
    WHERE plan IS NOT NULL
    GROUP BY p.seq, entry_no, p.id_obra, plan, p.fecha_inicio
)
SELECT *, if(due_date > DATE '2025-12-31', 0, DATE '2025-12-31' - due_date)::INTEGER AS days_overdue
FROM due
