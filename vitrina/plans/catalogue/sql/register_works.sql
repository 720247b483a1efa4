WITH works AS (
    SELECT id_obra, nombre_obra, pendiente,
           length(nombre_obra) > 250 OR length(fecha_periodo) > 100 OR length(tipo_obra) > 9
               OR length(dimensiones) > 80 OR length(estilo_descripcion) > 80
               OR length(descripcion_materiales_tecnicas) > 300 AS too_long,
           nombre_obra || fecha_periodo || tipo_obra || dimensiones || estilo_descripcion
               || descripcion_materiales_tecnicas IS NULL AS incomplete,
           tipo_obra NOT IN ('pintura', 'escultura') AS off_domain
    FROM obra
),
requests AS (
    SELECT *, coalesce(
               (SELECT min(id_obra) FROM works
                WHERE NOT pendiente AND nombre_obra = r.nombre_obra),
               (SELECT min(id_obra) FROM works
                WHERE pendiente AND nombre_obra = r.nombre_obra AND id_obra < r.id_obra
                  AND NOT (too_long OR incomplete OR off_domain))) AS holder
    FROM works r
    WHERE pendiente
)
SELECT id_obra,
       CASE WHEN too_long THEN 'too_long' WHEN holder IS NOT NULL THEN 'duplicate_title'
            WHEN incomplete THEN 'required' WHEN off_domain THEN 'domain' END AS reject_code,
       if(too_long, NULL, holder) AS duplicate_of
FROM requests
