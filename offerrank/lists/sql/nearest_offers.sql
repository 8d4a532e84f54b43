SELECT user_id, offer_id, row_number() OVER (PARTITION BY user_id ORDER BY distance, offer_id)::INT AS rank
FROM ${user_homes} JOIN ${home_distances} USING (pref_name)
WHERE test = 1 AND distance < 3.33
QUALIFY rank <= 10
