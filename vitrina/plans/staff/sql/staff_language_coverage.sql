WITH staff AS (
    SELECT id_museo, id_empleado, idiomas, bool_or(rol_empleado = 'curador') AS curator,
           count(*) OVER (PARTITION BY id_museo) AS n_staff
    FROM historico_empleado s
    JOIN empleado_profesional e ON e.id_empleado_prof = s.id_empleado
    WHERE NOT s.pendiente AND NOT e.pendiente AND fecha_fin IS NULL AND id_museo IS NOT NULL
    GROUP BY id_museo, id_empleado, idiomas
)
SELECT id_museo, id_idioma, count(*) AS n_speakers, count(*) FILTER (curator) AS n_curators,
       count(*) / n_staff AS share
FROM (SELECT *, unnest(list_distinct(idiomas)) AS id_idioma FROM staff)
WHERE id_idioma IS NOT NULL
GROUP BY id_museo, id_idioma, n_staff
