-- The visit columns for a relation `seen` of counted visits, which the caller defines.
WITH listings AS (
    SELECT *, count(pref_name) OVER (PARTITION BY offer_id, pref_name) AS pref_count,
           count(small_area_name) OVER (PARTITION BY offer_id, small_area_name) AS small_area_count
    FROM ${offer_listings}
)
SELECT v.user_id, v.offer_id, v.purchase_flg, v.purchase_cumsum, v.visit_cumcount,
       l.* EXCLUDE (offer_id, pref_name, small_area_name, latitude, longitude),
       u.is_female, u.age,
       (u.latitude - l.latitude) * (u.latitude - l.latitude)
           + (u.longitude - l.longitude) * (u.longitude - l.longitude) AS distance,
       coalesce(l.pref_name = u.pref_name, false) AS same_pref
FROM seen v
JOIN listings l ON l.offer_id = v.offer_id
LEFT JOIN ${located_users} u ON u.user_id = v.user_id
WHERE v.purchase_flg = 1 OR distance < 3.33
