SELECT purchase_id, offer_id, user_id, i_date, 1 AS target
FROM ${first_lines} JOIN ${bought_pairs} USING (user_id) JOIN offers_train USING (offer_id)
WHERE i_date BETWEEN dispfrom AND dispend
