WITH years AS (
    SELECT *, unnest(range(year(fecha_inicio), 2026))::INTEGER AS anio
    FROM historico_obra_movimiento
    WHERE NOT pendiente AND id_obra IS NOT NULL AND id_museo_coleccion IS NOT NULL
),
in_force AS (
    SELECT * FROM years
    WHERE fecha_fin IS NULL OR fecha_fin > make_date(anio, 12, 31)
    QUALIFY row_number() OVER (PARTITION BY id_obra, anio ORDER BY fecha_inicio DESC, seq DESC) = 1
)
SELECT id_museo_coleccion, anio, count(*) AS n_obras,
       count(*) FILTER (destacada = 'si') AS n_destacadas,
       CAST(coalesce(sum(valor_obra), 0) AS DECIMAL(28, 2)) AS valor_total
FROM in_force
GROUP BY ALL
