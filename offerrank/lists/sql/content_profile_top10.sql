SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY sum(matches) DESC, m.offer_id)::INT AS rank,
       m.offer_id, sum(matches)::BIGINT AS score
FROM ${bought_pairs} b JOIN ${attribute_matches} m ON m.past_offer_id = b.offer_id
GROUP BY user_id, m.offer_id
QUALIFY rank <= 10
