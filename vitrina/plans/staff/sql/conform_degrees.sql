WITH employees AS (
-- DuckDB also accepts trailing commas, NaN and Infinity, which are not JSON.
    SELECT *, CASE WHEN json_valid(formaciones) AND regexp_matches(formaciones, '^\s*\[')
                    AND NOT regexp_matches(regexp_replace(formaciones, '"([^"\\]|\\.)*"', '0', 'g'),
                                           '(?i),\s*[\]}]|nan|inf')
                   THEN json_extract(formaciones, '$[*]') END AS elements
    FROM empleado_profesional
),
entries AS (
    SELECT id_empleado_prof, generate_subscripts(elements, 1)::INTEGER AS entry_no,
           unnest(elements) AS element
    FROM employees
),
texts AS (
    SELECT id_empleado_prof, entry_no, list_reverse(json_keys(element)) AS names,
           list_reverse(json_extract_string(element, '$.*')) AS contents,
           contents[list_position(names, 'titulo')] AS title,
           contents[list_position(names, 'especialidad')] AS speciality,
           contents[list_position(names, 'ano')] AS written,
           CASE WHEN regexp_full_match(written, '[0-9]{4}(-[0-9]{1,2}){2}') AND written[:4] > '0000'
                THEN TRY_CAST(written AS DATE) END AS awarded
    FROM entries
)
SELECT id_empleado_prof, entry_no, title AS nombre_titulo, awarded AS ano,
       speciality AS descripcion_especialidad,
       CASE WHEN written IS NOT NULL AND awarded IS NULL THEN 'bad_type'
            WHEN length(title) > 100 OR length(speciality) > 200 THEN 'too_long'
            WHEN title || speciality IS NULL OR awarded IS NULL THEN 'required' END AS reject_code
FROM texts
UNION ALL
SELECT id_empleado_prof, 0, NULL, NULL, NULL, 'bad_type'
FROM employees
WHERE formaciones IS NOT NULL AND elements IS NULL
