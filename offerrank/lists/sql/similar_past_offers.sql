SELECT m.offer_id,
       row_number() OVER (PARTITION BY m.offer_id ORDER BY matches DESC, price_gap NULLS LAST, past_offer_id)::INT AS rank,
       past_offer_id, matches, price_gap, coalesce(b.buyers, 0) AS buyers
FROM ${attribute_matches} m
LEFT JOIN (SELECT offer_id, count(DISTINCT user_id) AS buyers FROM purchases GROUP BY offer_id) b
    ON b.offer_id = m.past_offer_id
QUALIFY rank <= 10
