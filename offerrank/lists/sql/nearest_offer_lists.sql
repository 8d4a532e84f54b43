SELECT user_id, line_no, count(offer_id)::INT AS n_offers,
       coalesce(string_agg(offer_id, ' ' ORDER BY rank), '') AS purchased_coupons
FROM roster LEFT JOIN ${nearest_offers} USING (user_id)
GROUP BY user_id, line_no
