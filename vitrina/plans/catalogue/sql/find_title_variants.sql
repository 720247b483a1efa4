WITH keyed AS (
    SELECT id_obra, nombre_obra,
           translate(lower(nombre_obra), 'áéíóúüñ', 'aeiouun')
               .regexp_replace('[\x{0300}-\x{036F}]', '', 'g')
               .regexp_replace('[ \t\r\n]+', ' ', 'g')
               .trim(' ') AS title_key
    FROM obra
)
SELECT title_key, count(*) AS n_obras, count(DISTINCT nombre_obra) AS n_spellings,
       min(id_obra) AS first_id_obra
FROM keyed
WHERE title_key <> ''
GROUP BY title_key
HAVING n_spellings > 1
