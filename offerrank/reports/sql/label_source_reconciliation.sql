WITH lines AS (SELECT user_id, offer_id, count(DISTINCT purchase_id) AS n FROM purchases GROUP BY ALL),
flagged AS (
    SELECT user_id, offer_id, count(DISTINCT (i_date, purchase_id)) AS n
    FROM visits WHERE purchase_flg = 1 AND user_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, offer_id, coalesce(l.n, 0) AS n_purchases, coalesce(f.n, 0) AS n_flagged,
       CASE WHEN f.n IS NULL THEN 'purchases_only' WHEN l.n IS NULL THEN 'visits_only'
            WHEN l.n = f.n THEN 'agree' ELSE 'counts_differ' END AS status
FROM lines l FULL JOIN flagged f USING (user_id, offer_id)
