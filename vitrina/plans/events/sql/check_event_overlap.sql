SELECT r.seq,
       CASE WHEN r.fecha_inicio_evento >= r.fecha_fin_evento THEN 'too_short'
            WHEN count(s.seq) > 0 THEN 'overlap' END AS reject_code,
       count(s.seq) AS n_conflicts, min(s.seq) AS first_conflict_seq
FROM evento r
LEFT JOIN evento s
       ON NOT s.pendiente AND s.id_museo = r.id_museo AND (s.id_evento = r.id_evento) IS NOT TRUE
      AND (r.fecha_inicio_evento BETWEEN s.fecha_inicio_evento AND s.fecha_fin_evento
           OR r.fecha_fin_evento BETWEEN s.fecha_inicio_evento AND s.fecha_fin_evento
           OR s.fecha_inicio_evento BETWEEN r.fecha_inicio_evento AND r.fecha_fin_evento)
WHERE r.pendiente
GROUP BY r.seq, r.fecha_inicio_evento, r.fecha_fin_evento
