WITH prices AS (
    SELECT id_museo, unnest(tarifas, recursive := true) FROM museo
),
days AS (
    SELECT DISTINCT id_museo, tipo_ticket,
           unnest([fecha_inicio::DATE, fecha_inicio::DATE + 1, fecha_fin + 1]) AS fecha
    FROM prices
),
priced AS (
    SELECT *, lead(fecha) OVER (PARTITION BY id_museo, tipo_ticket ORDER BY fecha) - 1 AS until,
           (SELECT precio FROM prices p
            WHERE p.id_museo = d.id_museo AND p.tipo_ticket = d.tipo_ticket AND precio IS NOT NULL
              AND fecha_inicio <= fecha AND (fecha_fin IS NULL OR fecha_fin >= fecha)
            ORDER BY fecha_inicio DESC, precio DESC LIMIT 1) AS precio
    FROM days d
    WHERE fecha IS NOT NULL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY id_museo, tipo_ticket ORDER BY fecha)
            - row_number() OVER (PARTITION BY id_museo, tipo_ticket, precio ORDER BY fecha) AS run
    FROM priced
)
SELECT id_museo, tipo_ticket, min(fecha) AS desde, last(until ORDER BY fecha) AS hasta, precio
FROM runs
WHERE precio IS NOT NULL
GROUP BY id_museo, tipo_ticket, precio, run
