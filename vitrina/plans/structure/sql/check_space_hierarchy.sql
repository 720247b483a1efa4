SELECT s.id_estructura, s.pendiente,
       CASE WHEN s.id_jerarquia_estructura IS NULL
                THEN if(s.tipo <> 'edificio', 'parent_required', NULL)
            WHEN s.id_jerarquia_museo = s.id_museo AND s.id_jerarquia_estructura = s.id_estructura
                THEN 'self_parent'
            WHEN s.id_jerarquia_museo <> s.id_museo THEN 'other_museum'
            WHEN s.tipo <> 'edificio' AND s.direccion IS NOT NULL THEN 'address_not_allowed'
            WHEN p.tipo IS NULL THEN 'parent_missing'
            WHEN p.tipo = 'edificio' AND s.tipo <> 'piso' THEN 'floor_expected'
            WHEN p.tipo = 'piso' AND s.tipo <> 'area seccion' THEN 'area_expected'
            WHEN p.tipo = 'area seccion' THEN 'parent_is_leaf' END AS reject_code
FROM estructura s
LEFT JOIN estructura p
       ON NOT p.pendiente AND p.clase = s.clase
      AND p.id_museo = s.id_jerarquia_museo AND p.id_estructura = s.id_jerarquia_estructura
WHERE s.clase = 'fisica'
