WITH stops AS (
    SELECT *, lag(id_museo_sala) OVER (PARTITION BY id_obra ORDER BY fecha_inicio, seq) AS from_museo,
           id_museo_sala AS to_museo
    FROM historico_obra_movimiento
    WHERE NOT pendiente AND id_obra IS NOT NULL
      AND fecha_inicio IS NOT NULL AND id_museo_sala IS NOT NULL
)
SELECT from_museo, to_museo, count(*) AS n_transfers, count(DISTINCT id_obra) AS n_obras,
       count(*) FILTER (tipo_obtencion IN ('comprado', 'comprado a otro museo')) AS n_bought,
       CAST(coalesce(sum(valor_obra), 0) AS DECIMAL(28, 2)) AS valor_total
FROM stops
WHERE from_museo <> to_museo
GROUP BY ALL
