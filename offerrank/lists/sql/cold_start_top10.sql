WITH members AS (SELECT user_id, dense_rank() OVER (ORDER BY sex_id, floor(age / 10), pref_name) AS segment FROM users),
evidence AS (
    SELECT m.segment, n.offer_id, count(*) AS pairs
    FROM ${bought_pairs} b
    JOIN members m USING (user_id)
    JOIN offers_train o USING (offer_id)
    JOIN offers_test n ON n.genre_name = o.genre_name AND n.large_area_name = o.large_area_name
    GROUP BY ALL
),
scores AS (
    SELECT user_id, offer_id, coalesce(pairs, 0) AS segment_score, coalesce(total, 0)::BIGINT AS overall_score
    FROM (SELECT * FROM members ANTI JOIN purchases USING (user_id))
    CROSS JOIN offers_test
    LEFT JOIN evidence USING (segment, offer_id)
    LEFT JOIN (SELECT offer_id, sum(pairs) AS total FROM evidence GROUP BY offer_id) USING (offer_id)
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY segment_score DESC, overall_score DESC, offer_id)::INT AS rank,
       offer_id, segment_score, overall_score
FROM scores
QUALIFY rank <= 10
