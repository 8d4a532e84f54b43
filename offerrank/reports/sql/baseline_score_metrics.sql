WITH examples AS (
    SELECT CASE WHEN dispfrom < TIMESTAMP '2012-06-17' THEN 'train' ELSE 'valid' END AS split,
           genre_name, coalesce(u.pref_name = o.pref_name, false) AS is_local, purchase_flg AS y
    FROM visits JOIN users u USING (user_id) JOIN offers_train o USING (offer_id)
    WHERE dispfrom >= TIMESTAMP '2012-01-08'
),
scored AS (
    SELECT *, (count(*) FILTER (split = 'train' AND y = 1) OVER cell + 1)
              / (count(*) FILTER (split = 'train') OVER cell + 2) AS score
    FROM examples WINDOW cell AS (PARTITION BY genre_name, is_local)
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY split ORDER BY score)
              + (count(*) OVER (PARTITION BY split, score) - 1) / 2 AS mid_rank
    FROM scored
)
SELECT split, count(*) AS n_rows, sum(y)::BIGINT AS positives, avg(score) AS mean_score,
       avg(-ln(CASE y WHEN 1 THEN score ELSE 1 - score END)) AS log_loss, avg(pow(score - y, 2)) AS brier,
       (sum(mid_rank * y) - positives * (positives + 1) / 2) / nullif(positives * (n_rows - positives), 0) AS auc
FROM ranked
GROUP BY split
