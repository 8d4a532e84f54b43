-- Every non-null category or place name in the source tables.
SELECT 'users' AS table_name, *
FROM (UNPIVOT (SELECT sex_id, pref_name FROM users) ON COLUMNS(*) INTO NAME column_name VALUE term)
UNION ALL
SELECT CASE test WHEN 0 THEN 'offers_train' ELSE 'offers_test' END, column_name, term
FROM (UNPIVOT ${all_offers} ON capsule_text, genre_name, large_area_name, pref_name, small_area_name
      INTO NAME column_name VALUE term)
UNION ALL
SELECT 'purchases', 'small_area_name', small_area_name FROM purchases WHERE small_area_name IS NOT NULL
UNION ALL
SELECT 'locations', *
FROM (UNPIVOT (SELECT pref_name, prefectual_office FROM locations) ON COLUMNS(*) INTO NAME column_name VALUE term)
