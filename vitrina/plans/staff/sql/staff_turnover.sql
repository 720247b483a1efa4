WITH last_ended AS (
    SELECT id_museo,
           if(fecha_fin < fecha_inicio, -1, 1)
               * year(age(greatest(fecha_inicio, fecha_fin), least(fecha_inicio, fecha_fin))) AS n
    FROM historico_empleado
    WHERE NOT pendiente AND id_empleado IS NOT NULL
      AND fecha_inicio IS NOT NULL AND fecha_fin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_museo, id_empleado
                               ORDER BY fecha_inicio DESC, seq DESC) = 1
)
SELECT id_museo, count(n) AS n_empleados, avg(n) AS promedio_anios,
       CASE WHEN avg(n) < 5 THEN 3 WHEN avg(n) <= 10 THEN 2 WHEN avg(n) > 10 THEN 1 END AS rotacion
FROM museo
LEFT JOIN last_ended USING (id_museo)
GROUP BY id_museo
