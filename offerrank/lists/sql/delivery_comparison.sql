WITH judged AS ${judged_deliveries}, names AS (SELECT DISTINCT delivery FROM list_files)
SELECT one.delivery AS delivery_a, other.delivery AS delivery_b, count(a.user_id) AS n_users,
       count(*) FILTER (a.precision - b.precision > 1e-9) AS a_wins,
       count(*) FILTER (a.precision - b.precision < -1e-9) AS b_wins,
       avg(a.precision - b.precision) AS map_gap,
       stddev_samp(a.precision - b.precision) / sqrt(n_users) AS std_error,
       avg(if(a.user_id IS NULL, NULL, len(list_intersect(a.ten, b.ten)))) AS mean_shared
FROM names AS one
JOIN names AS other ON one.delivery < other.delivery
LEFT JOIN judged AS a ON a.delivery = one.delivery
LEFT JOIN judged AS b ON b.delivery = other.delivery AND b.user_id = a.user_id
GROUP BY one.delivery, other.delivery
