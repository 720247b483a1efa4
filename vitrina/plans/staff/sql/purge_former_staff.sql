WITH stints AS (
    SELECT * FROM historico_empleado WHERE NOT pendiente
), counts AS (
    SELECT id_empleado_prof,
        (SELECT count(*) FROM stints WHERE id_empleado = id_empleado_prof) AS n_stints,
        (SELECT count(*) FROM stints WHERE id_empleado = id_empleado_prof
            AND fecha_fin <= DATE '2020-12-31') AS n_old,
        (SELECT count(*) FROM historico_obra_movimiento h
         SEMI JOIN stints s ON s.id_empleado = h.id_empleado AND s.id_museo = h.id_museo_empleado
          AND s.id_estructura_org = h.id_estructura_org_empleado
          AND s.fecha_inicio = h.fecha_inicio_empleado
         WHERE NOT h.pendiente AND h.id_empleado = id_empleado_prof) AS n_placements,
        (SELECT count(DISTINCT id_historico_mant_re) FROM historico_mantenimiento_realizado m
         SEMI JOIN stints s ON s.id_empleado = m.id_empleado AND s.id_museo = m.id_museo
          AND s.id_estructura_org = m.id_estructura_org
          AND s.fecha_inicio = m.fecha_inicio_hist_empleado
         WHERE NOT m.pendiente AND m.id_empleado = id_empleado_prof) AS n_maintenance
    FROM empleado_profesional WHERE NOT pendiente
)
SELECT id_empleado_prof,
       CASE WHEN n_stints = 0 OR n_old < n_stints THEN 'not_due'
            WHEN n_placements > 0 OR n_maintenance > 0 THEN 'referenced' ELSE 'deleted' END AS outcome,
       n_stints, n_placements, n_maintenance
FROM counts
