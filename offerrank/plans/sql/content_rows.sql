-- The content columns for a relation `pairs` of user_id and offer_id, which the caller defines.
SELECT p.user_id, p.offer_id,
       o.* EXCLUDE (test, offer_id)
           RENAME (pref_name AS pref_name_coupon, latitude AS latitude_coupon, longitude AS longitude_coupon),
       u.reg_date, u.sex_id, u.age, u.withdraw_date,
       u.pref_en AS pref_name_user, u.latitude AS latitude_user, u.longitude AS longitude_user,
       coalesce(o.pref_name = u.pref_en, false) AS same_pref,
       abs(o.longitude - u.longitude) AS longitude_dist,
       abs(o.latitude - u.latitude) AS latitude_dist,
       d.dist
FROM pairs p
JOIN ${clean_offers} o ON o.offer_id = p.offer_id
JOIN ${all_offers} untranslated ON untranslated.offer_id = p.offer_id
LEFT JOIN ${located_users} u ON u.user_id = p.user_id
LEFT JOIN ${place_distances} d ON d.home = u.pref_name AND d.shop = untranslated.pref_name
