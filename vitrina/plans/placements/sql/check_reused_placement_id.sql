SELECT r.seq, r.id_historico_obra_movimiento, max(s.fecha_inicio) AS stored_start,
       if(r.fecha_inicio <= max(s.fecha_inicio), 'reused_id_not_later', NULL) AS reject_code
FROM historico_obra_movimiento r
LEFT JOIN historico_obra_movimiento s
       ON NOT s.pendiente AND s.id_historico_obra_movimiento = r.id_historico_obra_movimiento
WHERE r.pendiente
GROUP BY r.seq, r.id_historico_obra_movimiento, r.fecha_inicio
