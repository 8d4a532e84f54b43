SELECT s.*, count(v.i_date) AS "views", min(v.i_date) AS first_view, max(v.i_date) AS last_view,
       (epoch_us(s.bought_at) - epoch_us(min(v.i_date))) // 1000000 AS lead_seconds,
       first(v.referrer ORDER BY v.i_date, v.referrer NULLS LAST) AS first_referrer
FROM (SELECT purchase_id, user_id, offer_id, min(i_date) AS bought_at FROM purchases GROUP BY ALL) s
LEFT JOIN visits v ON v.user_id = s.user_id AND v.offer_id = s.offer_id AND v.i_date <= s.bought_at
GROUP BY s.purchase_id, s.user_id, s.offer_id, s.bought_at
