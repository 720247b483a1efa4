WITH last_placements AS (
    SELECT id_obra, id_historico_obra_movimiento, planes
    FROM historico_obra_movimiento
    WHERE NOT pendiente
    QUALIFY seq = max(seq) OVER (PARTITION BY id_obra, id_historico_obra_movimiento)
),
linked AS (
    SELECT id_historico_mant_re,
           (SELECT s.rol_empleado FROM historico_empleado s
            WHERE NOT s.pendiente AND s.id_empleado = r.id_empleado AND s.id_museo = r.id_museo
              AND s.id_estructura_org = r.id_estructura_org
              AND s.fecha_inicio = r.fecha_inicio_hist_empleado
            ORDER BY s.seq DESC LIMIT 1) AS rol_empleado,
           list_filter(planes, lambda p: p.id_mantenimiento_obra = r.id_mantenimiento_obra)[1]
               .tipo_resposable AS tipo_resposable
    FROM (SELECT DISTINCT * FROM historico_mantenimiento_realizado WHERE NOT pendiente) r
    LEFT JOIN last_placements USING (id_obra, id_historico_obra_movimiento)
)
SELECT *, CASE WHEN rol_empleado IS NULL THEN 'stint_missing'
               WHEN rol_empleado NOT IN ('curador', 'restaurador') THEN 'role_not_allowed'
               WHEN tipo_resposable IS NULL THEN 'plan_missing'
               WHEN tipo_resposable <> rol_empleado THEN 'role_mismatch' END AS reject_code
FROM linked
