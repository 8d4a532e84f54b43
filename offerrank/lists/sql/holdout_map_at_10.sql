WITH held_out AS (SELECT * FROM offers_train WHERE dispfrom >= TIMESTAMP '2012-06-17'),
truth AS (SELECT *, 1 AS hit FROM ${bought_pairs} SEMI JOIN held_out USING (offer_id)),
listed AS (
    SELECT r.user_id, o.offer_id, row_number() OVER (
               PARTITION BY r.user_id
               ORDER BY coalesce(o.pref_name = u.pref_name, false) DESC, price_rate DESC NULLS LAST, o.offer_id
           ) AS place
    FROM roster r LEFT JOIN users u USING (user_id), held_out o
    QUALIFY place <= 10
),
judged AS (
    SELECT user_id, list(offer_id ORDER BY place) AS offer_ids, count(hit) AS hits, sum(gain) AS total
    FROM (
        SELECT *, hit * count(hit) OVER (PARTITION BY user_id ORDER BY place) / place AS gain
        FROM listed LEFT JOIN truth USING (user_id, offer_id)
    )
    GROUP BY user_id
),
per_user AS (
    SELECT user_id, coalesce(offer_ids, []) AS offer_ids, coalesce(n, 0) AS n_truth, coalesce(hits, 0)::INT AS hits,
           coalesce(total / least(n, 10), 0) AS average_precision
    FROM roster
    LEFT JOIN judged USING (user_id)
    LEFT JOIN (SELECT user_id, count(*) AS n FROM truth GROUP BY user_id) USING (user_id)
)
SELECT *, avg(average_precision) OVER () AS map_at_10 FROM per_user
