-- The Jaccard similarity of every two users who bought a common kind of offer.
WITH kinds AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (
        SELECT DISTINCT user_id, capsule_text, pref_name FROM purchases JOIN offers_train USING (offer_id)
        WHERE capsule_text IS NOT NULL AND pref_name IS NOT NULL
    )
)
SELECT a.user_id, b.user_id AS other_user_id, count(*) / (a.size + b.size - count(*)) AS similarity
FROM kinds a JOIN kinds b USING (capsule_text, pref_name)
WHERE a.user_id <> b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
