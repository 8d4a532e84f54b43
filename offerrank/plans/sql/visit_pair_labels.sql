SELECT user_id, offer_id, min(purchase_flg)::INT AS target,
       count(DISTINCT purchase_flg) = 2 AS "conflict", count(*) AS n_rows
FROM visits
WHERE user_id IS NOT NULL
GROUP BY user_id, offer_id
