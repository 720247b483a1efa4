SELECT DISTINCT o.nombre_obra, r.nombre_sala, p.orden_recomendado
FROM historico_obra_movimiento p
JOIN obra o ON o.id_obra = p.id_obra AND NOT o.pendiente
JOIN sala_exposicion r
  ON r.id_museo = p.id_museo_sala AND r.id_estructura_fisica = p.id_estructura_fisica
 AND r.id_sala = p.id_sala
WHERE NOT p.pendiente AND p.fecha_fin IS NULL AND lower(p.destacada) = 'si'
  AND r.id_museo IN (SELECT id_museo FROM museo WHERE contains(lower(nombre), 'arte'))
ORDER BY p.orden_recomendado NULLS LAST
