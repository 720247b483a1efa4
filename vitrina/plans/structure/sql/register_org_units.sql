WITH RECURSIVE units AS (
    SELECT *, coalesce(length(nombre) > 100 OR length(nivel) > 50 OR length(tipo) > 50, false)
                  AS too_long,
           CASE WHEN id_museo IS NULL OR nombre || nivel || tipo IS NULL THEN 'required'
                WHEN NOT regexp_full_match(nivel, 'Nivel [1-4]') OR tipo NOT IN
                     ('direccion', 'departamento', 'seccion', 'subdepartamento', 'subseccion')
                    THEN 'domain'
                WHEN id_museo NOT IN (SELECT id_museo FROM museo) THEN 'orphan' END AS own_fault,
           CASE nivel WHEN 'Nivel 2' THEN 'Nivel 1' WHEN 'Nivel 3' THEN 'Nivel 2'
                      WHEN 'Nivel 4' THEN 'Nivel 3' END AS level_above
    FROM estructura
    WHERE clase = 'organizacional'
),
standing AS (
    SELECT * FROM units
    WHERE NOT pendiente OR (NOT too_long AND own_fault IS NULL
                            AND nivel = 'Nivel 1' AND id_jerarquia_estructura IS NULL)
    UNION ALL
    SELECT u.*
    FROM units u
    JOIN standing p ON p.id_museo = u.id_museo AND p.id_estructura = u.id_jerarquia_estructura
    WHERE u.pendiente AND (NOT p.pendiente OR p.id_estructura < u.id_estructura)
      AND NOT u.too_long AND u.own_fault IS NULL AND p.nivel = u.level_above
)
SELECT u.id_estructura, u.id_museo,
       CASE WHEN u.too_long THEN 'too_long'
            WHEN u.id_jerarquia_estructura = u.id_estructura AND u.id_museo IS NOT NULL
                THEN 'self_parent'
            WHEN u.id_jerarquia_estructura IS NULL
                THEN if(u.nivel <> 'Nivel 1', 'parent_required', u.own_fault)
            WHEN p.nivel IS NULL THEN 'parent_missing'
            WHEN u.nivel IS NOT NULL AND p.nivel IS DISTINCT FROM u.level_above THEN 'bad_level'
            ELSE u.own_fault END AS reject_code
FROM units u
LEFT JOIN standing p
       ON p.id_museo = u.id_museo AND p.id_estructura = u.id_jerarquia_estructura
      AND (NOT p.pendiente OR p.id_estructura < u.id_estructura)
WHERE u.pendiente
