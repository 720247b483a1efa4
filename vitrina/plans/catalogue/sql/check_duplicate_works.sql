WITH requests AS (
    SELECT id_obra, coalesce(
               (SELECT min(id_obra) FROM obra WHERE nombre_obra = r.nombre_obra AND NOT pendiente),
               (SELECT min(id_obra) FROM obra
                WHERE nombre_obra = r.nombre_obra AND id_obra < r.id_obra)) AS duplicate_of
    FROM obra r
    WHERE pendiente
)
SELECT id_obra, if(duplicate_of IS NULL, NULL, 'duplicate_title') AS reject_code, duplicate_of
FROM requests
