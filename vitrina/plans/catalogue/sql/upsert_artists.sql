WITH entries AS (
    SELECT pendiente, id_obra, unnest(artistas) AS a, generate_subscripts(artistas, 1) AS entry_no
    FROM obra
),
versions AS (
    SELECT *, coalesce(
               a.fecha_muerte IS NOT NULL AND (a.fecha_muerte > a.fecha_nacimiento) IS NOT TRUE
               OR length(a.nombre_artista) > 60 OR length(a.apellido_artista) > 60
               OR length(a.apodo_artista) > 60 OR a.descripcion_estilo_tecnicas IS NULL
               OR length(a.descripcion_estilo_tecnicas) > 300, false) AS refused
    FROM entries
    WHERE a.id_artista IS NOT NULL
),
artists AS (
    SELECT last(a ORDER BY pendiente, id_obra, entry_no) FILTER (NOT refused) AS latest,
           count(*) FILTER (NOT refused) AS n_applied, count(*) FILTER (refused) AS n_refused
    FROM versions
    GROUP BY a.id_artista
)
SELECT latest.*, n_applied, n_refused FROM artists WHERE n_applied > 0
