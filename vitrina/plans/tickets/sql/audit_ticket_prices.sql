WITH prices AS (
    SELECT id_museo, unnest(tarifas, recursive := true) FROM museo
),
priced AS (
    SELECT *, (SELECT p.precio FROM prices p
               WHERE p.id_museo = t.id_museo AND p.tipo_ticket = t.tipo_ticket
                 AND p.precio IS NOT NULL AND fecha_inicio <= fecha_hora_ticket
                 AND (fecha_fin IS NULL OR fecha_fin >= fecha_hora_ticket)
               ORDER BY fecha_inicio DESC, p.precio DESC LIMIT 1) AS precio_tarifa
    FROM ticket t
)
SELECT *, CASE WHEN precio > precio_tarifa THEN 'overcharged'
               WHEN precio < precio_tarifa THEN 'undercharged' ELSE 'no_price' END AS issue
FROM priced
WHERE precio IS DISTINCT FROM precio_tarifa
