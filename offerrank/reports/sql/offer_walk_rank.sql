WITH RECURSIVE pairs AS ${bought_pairs},
edges AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS degree
    FROM (
        SELECT 'u' || user_id AS source, 'o' || offer_id AS target FROM pairs
        UNION ALL
        SELECT 'o' || offer_id, 'u' || user_id FROM pairs
    )
),
nodes AS (SELECT DISTINCT source AS node, degree FROM edges),
walk AS (
    SELECT 0 AS step, node, 1 / (SELECT count(*) FROM nodes) AS score FROM nodes
    UNION ALL
    SELECT step + 1, target, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score / degree)
    FROM walk JOIN edges ON source = node
    WHERE step < 20
    GROUP BY step, target
)
SELECT node[2:] AS offer_id, degree AS buyers, score
FROM walk JOIN nodes USING (node)
WHERE step = 20 AND node[1] = 'o'
