SELECT test, offer_id, 'pref' AS kind, pref_name AS area_name, count(*) AS n_listings
FROM ${all_listings} WHERE pref_name IS NOT NULL GROUP BY ALL
UNION ALL
SELECT test, offer_id, 'small_area', small_area_name, count(*)
FROM ${all_listings} WHERE small_area_name IS NOT NULL GROUP BY ALL
