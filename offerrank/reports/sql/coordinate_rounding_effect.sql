SELECT u.pref_name AS home_pref, a.pref_name AS listing_pref,
       pow(u.latitude - l.latitude, 2) + pow(u.longitude - l.longitude, 2) AS exact_distance,
       pow(u.latitude - a.latitude, 2) + pow(u.longitude - a.longitude, 2) AS rounded_distance,
       CASE WHEN rounded_distance < 3.33 THEN 'gained' ELSE 'lost' END AS effect,
       count(*) AS n_rows
FROM visits
JOIN ${located_users} u USING (user_id)
JOIN ${offer_listings} a USING (offer_id)
JOIN locations l ON l.pref_name = a.pref_name
WHERE purchase_flg = 0 AND test = 0 AND (rounded_distance < 3.33) <> (exact_distance < 3.33)
GROUP BY ALL
