WITH both_sides AS (
    SELECT false AS serving, * FROM ${visit_training_set}
    UNION ALL
    SELECT true, * EXCLUDE (warm) FROM ${visit_candidates}
),
features AS (
    SELECT ['capsule_text', 'genre_name', 'large_area_name', 'price_rate', 'dispperiod',
            'is_female', 'age', 'same_pref', 'purchase_cumsum', 'visit_cumcount'] AS names
),
cells AS (
    SELECT serving, unnest(names) AS feature,
           unnest([capsule_text, genre_name, large_area_name, price_rate::TEXT, dispperiod::TEXT, is_female::TEXT,
                   age::TEXT, same_pref::TEXT, purchase_cumsum::TEXT, visit_cumcount::TEXT]) AS level
    FROM both_sides, features
),
shares AS (
    SELECT feature,
           count(*) FILTER (NOT serving) / (SELECT nullif(count(*), 0) FROM both_sides WHERE NOT serving) AS trained,
           count(*) FILTER (serving) / (SELECT nullif(count(*), 0) FROM both_sides WHERE serving) AS served
    FROM cells GROUP BY feature, level
)
SELECT feature, count(*) FILTER (trained > 0) AS train_levels, count(*) FILTER (served > 0) AS candidate_levels,
       sum(abs(trained - served)) / 2 AS total_variation, sum(served * (trained = 0)::INT) AS unseen_share
FROM (SELECT unnest(names) AS feature FROM features) LEFT JOIN shares USING (feature)
GROUP BY feature
