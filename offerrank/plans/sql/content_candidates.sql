WITH pairs AS (SELECT user_id, offer_id FROM users, offers_test)
SELECT * FROM ${content_rows}
