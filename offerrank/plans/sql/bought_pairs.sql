SELECT DISTINCT user_id, offer_id FROM purchases
