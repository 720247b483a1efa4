WITH last_placements AS (
    SELECT id_obra, id_historico_obra_movimiento, planes
    FROM historico_obra_movimiento
    WHERE NOT pendiente
    QUALIFY seq = max(seq) OVER (PARTITION BY id_obra, id_historico_obra_movimiento)
),
linked AS (
    SELECT r.*,
           list_filter(planes, lambda p: p.id_mantenimiento_obra = r.id_mantenimiento_obra)[1] AS plan,
           (SELECT {'role': s.rol_empleado, 'since': s.fecha_inicio} FROM historico_empleado s
            WHERE NOT s.pendiente AND s.id_empleado = r.id_empleado AND s.id_museo = r.id_museo
              AND s.id_estructura_org = r.id_estructura_org
              AND r.fecha_inicio BETWEEN s.fecha_inicio AND coalesce(s.fecha_fin, r.fecha_inicio)
            ORDER BY s.fecha_inicio DESC, s.seq DESC LIMIT 1) AS stint
    FROM (SELECT DISTINCT * FROM historico_mantenimiento_realizado WHERE pendiente) r
    LEFT JOIN last_placements USING (id_obra, id_historico_obra_movimiento)
)
SELECT id_historico_mant_re,
       CASE WHEN plan IS NULL THEN 'plan_missing'
            WHEN stint IS NULL THEN 'employee_inactive'
            WHEN fecha_fin < fecha_inicio THEN 'end_before_start'
            WHEN length(observaciones) > 250 THEN 'too_long'
            WHEN stint.role IS NULL THEN 'stint_missing'
            WHEN stint.role NOT IN ('curador', 'restaurador') THEN 'role_not_allowed'
            WHEN plan.tipo_resposable IS NULL THEN 'plan_missing'
            WHEN plan.tipo_resposable <> stint.role THEN 'role_mismatch'
            WHEN observaciones IS NULL THEN 'required' END AS reject_code,
       if(reject_code IS NULL, stint.since, NULL) AS fecha_inicio_hist_empleado
FROM linked
