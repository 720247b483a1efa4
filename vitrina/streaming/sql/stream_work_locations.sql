SELECT id_obra, seq, fecha_inicio, id_museo_sala, id_estructura_fisica, id_sala, valor_obra,
       fecha_fin IS NULL AS on_show, count(*) OVER (PARTITION BY id_obra) AS n_reports
FROM historico_obra_movimiento
WHERE id_obra IS NOT NULL AND fecha_inicio IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_obra ORDER BY fecha_inicio DESC, seq) = 1
