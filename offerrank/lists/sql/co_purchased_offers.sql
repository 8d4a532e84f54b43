WITH pairs AS (SELECT *, count(*) OVER (PARTITION BY offer_id) AS buyers FROM ${bought_pairs})
SELECT a.offer_id, row_number() OVER (PARTITION BY a.offer_id ORDER BY count(*) DESC, b.offer_id)::INT AS rank,
       b.offer_id AS other_offer_id, count(*) AS shared_buyers, count(*) / sqrt(a.buyers * b.buyers) AS cosine
FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.offer_id <> b.offer_id
GROUP BY a.offer_id, b.offer_id, a.buyers, b.buyers
QUALIFY rank <= 10
