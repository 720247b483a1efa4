SELECT r.seq, if(count(h.seq) > 0, 'featured_taken', NULL) AS reject_code, min(h.seq) AS holder_seq
FROM historico_obra_movimiento r
LEFT JOIN historico_obra_movimiento h
       ON r.destacada = 'si' AND h.destacada = 'si' AND NOT h.pendiente AND h.fecha_fin IS NULL
      AND h.id_museo_sala = r.id_museo_sala AND h.id_estructura_fisica = r.id_estructura_fisica
      AND h.id_sala = r.id_sala
WHERE r.pendiente
GROUP BY r.seq
