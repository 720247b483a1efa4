WITH endings AS (
    SELECT r.seq, r.fecha_inicio, last(p.seq ORDER BY p.fecha_inicio, p.seq) AS ended
    FROM historico_obra_movimiento r
    JOIN historico_obra_movimiento p
      ON p.id_obra = r.id_obra AND p.fecha_inicio < r.fecha_inicio
     AND (NOT p.pendiente OR p.seq < r.seq)
    WHERE r.pendiente
    GROUP BY r.seq, r.fecha_inicio
)
SELECT seq, id_obra, fecha_inicio,
       coalesce((SELECT max_by(e.fecha_inicio, e.seq) FROM endings e WHERE ended = p.seq), fecha_fin)
           AS fecha_fin
FROM historico_obra_movimiento p
