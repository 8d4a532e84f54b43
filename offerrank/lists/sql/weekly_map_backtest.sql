WITH weeks AS (SELECT TIMESTAMP '2012-01-08' + INTERVAL 7 DAYS * unnest(range(24)) AS week_start),
candidates AS (
    SELECT week_start, offer_id, genre_name, pref_name FROM weeks, offers_train
    WHERE dispfrom >= week_start AND dispfrom < week_start + INTERVAL 7 DAYS
),
truth AS (
    SELECT week_start, user_id, offer_id, 1 AS hit
    FROM ${bought_pairs} JOIN candidates USING (offer_id) SEMI JOIN roster USING (user_id)
),
buyers AS (SELECT week_start, user_id, count(*) AS n_truth FROM truth GROUP BY ALL),
history AS (
    SELECT week_start, user_id, genre_name, pref_name, count(DISTINCT offer_id) AS score
    FROM purchases JOIN offers_train USING (offer_id), weeks
    WHERE i_date < week_start
    GROUP BY ALL
),
listed AS (
    SELECT week_start, user_id, offer_id, n_truth,
           row_number() OVER (PARTITION BY week_start, user_id ORDER BY coalesce(score, 0) DESC, offer_id) AS place
    FROM buyers JOIN candidates USING (week_start) LEFT JOIN history USING (week_start, user_id, genre_name, pref_name)
    QUALIFY place <= 10
),
gains AS (
    SELECT week_start,
           row_number() OVER (PARTITION BY week_start, user_id ORDER BY place) / place / least(n_truth, 10) AS gain
    FROM listed JOIN truth USING (week_start, user_id, offer_id)
)
SELECT w.week_start::DATE AS week_start,
       (SELECT count(*) FROM candidates c WHERE c.week_start = w.week_start) AS n_candidates,
       (SELECT count(*) FROM buyers b WHERE b.week_start = w.week_start) AS n_buyers,
       count(gain) AS hits,
       coalesce(sum(gain), 0) / (SELECT nullif(count(*), 0) FROM roster) AS map_at_10
FROM weeks w LEFT JOIN gains USING (week_start)
GROUP BY w.week_start
