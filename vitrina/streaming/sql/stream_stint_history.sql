SELECT seq, id_empleado, id_museo, id_estructura_org, rol_empleado, fecha_inicio,
       if(lead(pendiente) OVER career, lead(fecha_inicio) OVER career, fecha_fin) AS fecha_fin
FROM historico_empleado s
WHERE NOT pendiente
   OR id_empleado IS NOT NULL AND fecha_inicio IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM historico_empleado
                      WHERE id_empleado = s.id_empleado AND fecha_inicio >= s.fecha_inicio
                        AND (NOT pendiente OR seq < s.seq))
WINDOW career AS (PARTITION BY id_empleado ORDER BY fecha_inicio NULLS LAST, seq)
