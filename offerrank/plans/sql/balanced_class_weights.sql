SELECT user_id, offer_id, i_date, purchase_flg,
       count(*) OVER () / (count(DISTINCT purchase_flg) OVER () * count(*) OVER (PARTITION BY purchase_flg)) AS weight
FROM visits
WHERE user_id IS NOT NULL
