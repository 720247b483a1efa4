WITH RECURSIVE spaces AS (
    SELECT * FROM estructura WHERE NOT pendiente AND clase = 'fisica'
), chains (id_museo, id_estructura_fisica, museum, space) AS (
    SELECT id_museo, id_estructura, id_museo, id_estructura FROM spaces
    UNION
    SELECT c.id_museo, c.id_estructura_fisica, p.id_museo, p.id_estructura
    FROM chains c JOIN spaces s ON s.id_estructura = c.space
    JOIN spaces p ON p.id_museo = s.id_jerarquia_museo AND p.id_estructura = s.id_jerarquia_estructura
), roster AS (
    SELECT *, CAST(date_trunc('month', mes_ano) AS DATE) AS mes
    FROM asignacion_mensual WHERE NOT pendiente
), occupied AS (
    SELECT r.id_museo, r.id_estructura_fisica, r.id_sala, m.mes, sum(h.valor_obra) AS valor
    FROM sala_exposicion r
    JOIN historico_obra_movimiento h ON NOT h.pendiente AND h.id_museo_sala = r.id_museo
     AND h.id_estructura_fisica = r.id_estructura_fisica AND h.id_sala = r.id_sala
    JOIN (SELECT DISTINCT mes FROM roster) m
      ON h.fecha_inicio <= m.mes AND (h.fecha_fin IS NULL OR h.fecha_fin > m.mes)
    GROUP BY ALL
), shifts AS (
    SELECT o.*, t.turno, NOT EXISTS (
        SELECT 1 FROM chains c JOIN roster a ON a.id_museo = c.museum AND a.id_estructura_fisica = c.space
        WHERE c.id_museo = o.id_museo AND c.id_estructura_fisica = o.id_estructura_fisica
          AND a.mes = o.mes AND a.turno = t.turno AND a.tipo = 'vigilancia') AS unguarded
    FROM occupied o, (VALUES ('matutino'), ('vesperino'), ('nocturno')) t (turno)
)
SELECT id_museo, mes, turno, count(*) AS n_salas, count(*) FILTER (unguarded) AS n_unguarded,
       CAST(coalesce(sum(valor) FILTER (unguarded), 0) AS DECIMAL(28, 2)) AS valor_unguarded
FROM shifts GROUP BY ALL
