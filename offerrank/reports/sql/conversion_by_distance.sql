SELECT genre_name, coalesce(floor(dist / 50) * 50, -1)::INT AS band_km, count(*) AS "views",
       sum(purchase_flg)::BIGINT AS purchases, count(DISTINCT user_id) AS viewers,
       avg(purchase_flg) AS purchase_rate, avg(dist) AS mean_km
FROM visits JOIN users u USING (user_id) JOIN offers_train o USING (offer_id)
LEFT JOIN ${place_distances} d ON d.home = u.pref_name AND d.shop = o.pref_name
GROUP BY ALL
