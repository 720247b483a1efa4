WITH entries AS (
    SELECT id_obra, unnest(artistas) AS a, generate_subscripts(artistas, 1) AS entry_no FROM obra
)
SELECT id_obra, CAST(entry_no AS INTEGER) AS entry_no, a.id_artista, a.fecha_nacimiento,
       a.fecha_muerte,
       if(a.fecha_nacimiento IS NULL, 'birth_required', 'death_not_after_birth') AS reject_code
FROM entries
WHERE a.fecha_muerte IS NOT NULL AND (a.fecha_muerte > a.fecha_nacimiento) IS NOT TRUE
