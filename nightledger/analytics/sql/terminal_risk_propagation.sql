WITH RECURSIVE visits AS (
    SELECT DISTINCT ['card', card_num] AS card, ['terminal', terminal] AS terminal
    FROM card_transactions t
    WHERE oper_result = 'SUCCESS' AND card_num IS NOT NULL AND t.terminal IS NOT NULL
),
edges AS (
    SELECT *, count(*) OVER (PARTITION BY neighbour) AS degree
    FROM (SELECT card, terminal FROM visits UNION ALL SELECT terminal, card FROM visits)
        both_ways(node, neighbour)
),
nodes AS (
    SELECT DISTINCT node,
        node IN (SELECT ['card', card_num] FROM card_transactions
                 WHERE disputed AND card_num IS NOT NULL) AS is_source
    FROM edges
),
bases AS (
    SELECT node, if(is_source, 1 / count(*) FILTER (is_source) OVER (), 0) AS base FROM nodes
),
scores(step, node, score) AS (
    SELECT 0, node, base FROM bases
    UNION ALL
    SELECT s.step + 1, b.node, 0.15 * b.base + 0.85 * sum(s.score / e.degree)
    FROM bases b JOIN edges e ON e.node = b.node JOIN scores s ON s.node = e.neighbour
    WHERE s.step < 20
    GROUP BY s.step, b.node, b.base
)
SELECT node[1] AS node_type, node[2] AS node_id, score FROM scores WHERE step = 20
