-- Each purchase with the user and time of its earliest line.
SELECT purchase_id, user_id, i_date
FROM purchases
QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY i_date, user_id) = 1
