SELECT seq, id_obra, id_museo_sala, id_empleado, valor_obra,
       (SELECT max(fecha_fin) FROM historico_empleado
        WHERE NOT pendiente AND id_empleado = p.id_empleado AND id_museo = p.id_museo_empleado
          AND fecha_fin < DATE '2025-12-31') AS left_on
FROM historico_obra_movimiento p
WHERE NOT pendiente AND fecha_fin IS NULL
  AND NOT EXISTS (SELECT 1 FROM historico_empleado
                  WHERE NOT pendiente AND id_empleado = p.id_empleado
                    AND id_museo = p.id_museo_empleado AND fecha_inicio <= DATE '2025-12-31'
                    AND (fecha_fin IS NULL OR fecha_fin >= DATE '2025-12-31'))
