WITH RECURSIVE spaces AS (
    SELECT *, CASE
               WHEN length(nombre) > 50 OR length(tipo) > 15 OR length(descripcion) > 150
                   OR length(direccion) > 250 THEN 'too_long'
               WHEN id_jerarquia_estructura = id_estructura AND id_museo IS NOT NULL
                   THEN 'self_parent'
               WHEN tipo <> 'edificio' AND id_jerarquia_estructura IS NULL THEN 'parent_required'
               WHEN tipo <> 'edificio' AND direccion IS NOT NULL THEN 'address_not_allowed'
           END AS early_fault,
           CASE WHEN id_museo IS NULL OR nombre IS NULL THEN 'required'
                WHEN tipo NOT IN ('edificio', 'piso', 'area seccion') THEN 'domain'
                WHEN id_museo NOT IN (SELECT id_museo FROM museo) THEN 'orphan' END AS late_fault
    FROM estructura
    WHERE clase = 'fisica'
),
reached AS (
    SELECT id_estructura, id_museo, tipo, pendiente,
           if(pendiente, coalesce(early_fault, late_fault), NULL) AS reject_code
    FROM spaces
    WHERE NOT pendiente OR id_jerarquia_estructura IS NULL
    UNION ALL
    SELECT s.id_estructura, s.id_museo, s.tipo, s.pendiente, coalesce(
               s.early_fault,
               CASE p.tipo WHEN 'edificio' THEN if(s.tipo <> 'piso', 'floor_expected', NULL)
                           WHEN 'piso' THEN if(s.tipo <> 'area seccion', 'area_expected', NULL)
                           WHEN 'area seccion' THEN 'parent_is_leaf' END,
               s.late_fault)
    FROM spaces s
    JOIN reached p ON p.id_museo = s.id_museo AND p.id_estructura = s.id_jerarquia_estructura
    WHERE s.pendiente AND p.reject_code IS NULL AND p.tipo IS NOT NULL
      AND (NOT p.pendiente OR p.id_estructura < s.id_estructura)
)
SELECT s.id_estructura, s.id_museo,
       if(r.pendiente, r.reject_code, coalesce(s.early_fault, 'parent_missing')) AS reject_code
FROM spaces s
LEFT JOIN reached r USING (id_estructura)
WHERE s.pendiente
