WITH checked AS (
    SELECT *, CASE
        WHEN NOT pendiente THEN NULL
        WHEN length(nombre_coleccion) > 80 OR length(descripcion_caracteristica) > 300
            OR length(palabra_clave) > 50 THEN 'too_long'
        WHEN id_museo IS NULL OR id_estructura_org IS NULL OR orden_recorrido IS NULL
            OR nombre_coleccion || descripcion_caracteristica || palabra_clave IS NULL
            THEN 'required'
        WHEN NOT EXISTS (SELECT 1 FROM estructura WHERE NOT pendiente AND clase = 'organizacional'
                         AND id_museo = c.id_museo AND id_estructura = c.id_estructura_org)
            THEN 'orphan' END AS reject_code
    FROM coleccion_permanente c
),
followed AS (
    SELECT *, (SELECT list(orden_recorrido ORDER BY id_coleccion) FROM checked
               WHERE pendiente AND reject_code IS NULL AND id_museo = c.id_museo
                 AND (NOT c.pendiente OR id_coleccion > c.id_coleccion)) AS later_inserts
    FROM checked c
)
SELECT id_coleccion, id_museo, reject_code,
       CASE WHEN reject_code IS NULL
            THEN list_reduce(list_prepend(orden_recorrido, coalesce(later_inserts, [])),
                             lambda held, asked: held + if(held >= asked, 1, 0))
       END AS orden_recorrido
FROM followed
