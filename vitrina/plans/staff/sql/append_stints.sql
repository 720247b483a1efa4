WITH checked AS (
    SELECT *, CASE
        WHEN id_empleado IS NULL OR id_museo IS NULL OR id_estructura_org IS NULL
            OR fecha_inicio IS NULL OR rol_empleado IS NULL THEN 'required'
        WHEN rol_empleado NOT IN ('curador', 'restaurador', 'administrativo', 'director')
            THEN 'domain'
        WHEN NOT EXISTS (SELECT 1 FROM empleado_profesional
                         WHERE NOT pendiente AND id_empleado_prof = s.id_empleado)
          OR NOT EXISTS (SELECT 1 FROM estructura WHERE NOT pendiente AND clase = 'organizacional'
                         AND id_museo = s.id_museo AND id_estructura = s.id_estructura_org)
            THEN 'orphan' END AS own_fault
    FROM historico_empleado s
),
judged AS (
    SELECT *, CASE
        WHEN NOT pendiente THEN NULL
        WHEN length(rol_empleado) > 70 THEN 'too_long'
        WHEN EXISTS (SELECT 1 FROM checked
                     WHERE id_empleado = s.id_empleado AND fecha_inicio >= s.fecha_inicio
                       AND (NOT pendiente OR seq < s.seq AND own_fault IS NULL))
            THEN 'start_not_latest'
        ELSE own_fault END AS reject_code
    FROM checked s
)
SELECT seq, id_empleado, fecha_inicio, reject_code,
       CASE WHEN reject_code IS NOT NULL THEN NULL
            WHEN lead(pendiente) OVER career THEN lead(fecha_inicio) OVER career
            ELSE fecha_fin END AS fecha_fin
FROM judged
WINDOW career AS (PARTITION BY id_empleado, reject_code ORDER BY fecha_inicio NULLS LAST, seq)
