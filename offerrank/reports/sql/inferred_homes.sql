WITH areas AS (
    SELECT small_area_name, pref_name FROM ${all_listings}
    WHERE pref_name IS NOT NULL
    GROUP BY small_area_name, pref_name
    QUALIFY row_number() OVER (PARTITION BY small_area_name ORDER BY count(*) DESC, pref_name) = 1
),
inferred AS (
    SELECT user_id, pref_name AS inferred_pref, count(DISTINCT purchase_id) AS n
    FROM purchases JOIN areas USING (small_area_name)
    GROUP BY user_id, pref_name
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, pref_name) = 1
)
SELECT user_id, h.pref_name AS assumed_pref, u.pref_name IS NULL AS was_filled, inferred_pref,
       coalesce(n, 0) AS n_purchases, h.pref_name = inferred_pref AS agrees
FROM ${user_homes} h JOIN users u USING (user_id) LEFT JOIN inferred USING (user_id)
