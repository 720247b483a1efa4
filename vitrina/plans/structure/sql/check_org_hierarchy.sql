SELECT u.id_estructura, u.pendiente,
       CASE WHEN u.id_jerarquia_museo = u.id_museo AND u.id_jerarquia_estructura = u.id_estructura
                THEN 'self_parent'
            WHEN u.id_jerarquia_estructura IS NULL
                THEN if(u.nivel <> 'Nivel 1', 'parent_required', NULL)
            WHEN p.nivel IS NULL THEN 'parent_missing'
            WHEN p.nivel NOT IN ('Nivel 1', 'Nivel 2', 'Nivel 3', 'Nivel 4')
              OR p.nivel || ' > ' || u.nivel
                 NOT IN ('Nivel 1 > Nivel 2', 'Nivel 2 > Nivel 3', 'Nivel 3 > Nivel 4')
                THEN 'bad_level' END AS reject_code
FROM estructura u
LEFT JOIN estructura p
       ON NOT p.pendiente AND p.clase = u.clase
      AND p.id_museo = u.id_jerarquia_museo AND p.id_estructura = u.id_jerarquia_estructura
WHERE u.clase = 'organizacional'
