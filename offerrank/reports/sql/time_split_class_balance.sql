WITH labelled AS (
    SELECT *, CASE WHEN dispfrom >= TIMESTAMP '2012-06-17' THEN 'valid'
                   WHEN dispfrom >= TIMESTAMP '2012-01-08' THEN 'train' ELSE 'dropped' END AS split
    FROM ${visit_training_set}
)
SELECT split, count(*) FILTER (purchase_flg = 0) AS negatives, count(*) FILTER (purchase_flg = 1) AS positives,
       count(DISTINCT offer_id) AS n_offers, avg(purchase_flg) AS positive_rate
FROM (VALUES ('train'), ('valid'), ('dropped')) splits(split) LEFT JOIN labelled USING (split)
GROUP BY split
