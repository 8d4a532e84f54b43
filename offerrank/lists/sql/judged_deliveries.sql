WITH truth AS (
    SELECT user_id, list(DISTINCT offer_id) AS wanted
    FROM test_week_purchases SEMI JOIN offers_test USING (offer_id) GROUP BY user_id
), listed AS (
    SELECT delivery, user_id, ids IS NOT NULL AS is_listed, coalesce(ids[:10], []) AS ten, coalesce(wanted, []) AS wanted
    FROM (SELECT DISTINCT delivery FROM list_files) CROSS JOIN roster
    LEFT JOIN (SELECT * FROM ${list_lines} WHERE is_record AND is_last) USING (delivery, user_id)
    LEFT JOIN truth USING (user_id)
), placed AS (
    SELECT *, [p FOR p IN range(1, len(ten) + 1) IF list_contains(wanted, ten[p]) AND list_position(ten, ten[p]) = p] AS places
    FROM listed
)
SELECT *, coalesce(list_sum([n / places[n] FOR n IN range(1, len(places) + 1)]) / least(len(wanted), 10), 0) AS precision
FROM placed
