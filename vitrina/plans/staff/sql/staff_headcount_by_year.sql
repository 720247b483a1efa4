WITH years AS (
    SELECT *, unnest(range(year(fecha_inicio), 2026))::INTEGER AS anio
    FROM historico_empleado
    WHERE NOT pendiente AND id_empleado IS NOT NULL
      AND id_museo IS NOT NULL AND rol_empleado IS NOT NULL
),
present AS (
    SELECT DISTINCT id_museo, rol_empleado, id_empleado, anio, true AS this_year
    FROM years
    WHERE fecha_fin IS NULL OR fecha_fin > make_date(anio, 12, 31)
),
year_before AS (
    SELECT id_museo, rol_empleado, id_empleado, anio + 1 AS anio, true AS last_year FROM present
)
SELECT id_museo, rol_empleado, anio, count(this_year) AS headcount,
       count(*) FILTER (last_year IS NULL) AS n_joined, count(*) FILTER (this_year IS NULL) AS n_left
FROM present
FULL JOIN year_before USING (id_museo, rol_empleado, id_empleado, anio)
WHERE anio <= 2025
GROUP BY ALL
