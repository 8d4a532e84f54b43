WITH distances AS ${home_distances},
homes AS ${user_homes},
candidates AS (SELECT user_id, distance FROM homes JOIN distances USING (pref_name) WHERE test = 1),
bought AS (
    SELECT distance FROM ${bought_pairs} JOIN homes USING (user_id) JOIN distances USING (pref_name, offer_id)
    WHERE test = 0
),
counts AS (
    SELECT radius_limit,
           (SELECT count(*) FROM candidates WHERE distance < radius_limit) AS candidate_pairs,
           (SELECT count(*) FROM users)
               - (SELECT count(DISTINCT user_id) FROM candidates WHERE distance < radius_limit) AS users_without,
           (SELECT count(*) FROM bought) AS bought_pairs,
           (SELECT count(*) FROM bought WHERE distance < radius_limit) AS kept_pairs
    FROM (SELECT unnest([0.5, 1, 2, 3.33, 5, 10, 25])::DECIMAL(4, 2) AS radius_limit)
)
SELECT *, kept_pairs / nullif(bought_pairs, 0) AS recall FROM counts
