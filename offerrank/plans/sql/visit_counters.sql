SELECT user_id, offer_id, i_date, purchase_flg,
       greatest(sum(purchase_flg) OVER so_far - 1, 0)::BIGINT AS purchase_cumsum,
       greatest(count(*) OVER so_far - 2, 0) AS visit_cumcount
FROM visits
WHERE user_id IS NOT NULL
WINDOW so_far AS (PARTITION BY user_id, offer_id ORDER BY i_date, purchase_flg ROWS UNBOUNDED PRECEDING)
