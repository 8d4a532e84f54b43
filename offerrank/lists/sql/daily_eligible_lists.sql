WITH noons AS (SELECT unnest(range(TIMESTAMP '2012-06-24 12:00:00', TIMESTAMP '2012-07-01', INTERVAL 1 DAY)) AS noon),
members AS (
    SELECT noon, user_id, pref_name FROM ${user_homes}, noons
    WHERE reg_date <= noon AND (withdraw_date IS NULL OR withdraw_date >= noon)
),
eligible AS (
    SELECT DISTINCT noon, a.pref_name, offer_id, price_rate
    FROM offers_test JOIN offer_areas_test a USING (offer_id), noons
    WHERE noon BETWEEN dispfrom AND dispend
)
SELECT noon::DATE AS list_date, user_id, count(offer_id) AS n_eligible,
       coalesce(list(offer_id ORDER BY price_rate DESC NULLS LAST, offer_id) FILTER (offer_id IS NOT NULL),
                [])[:10] AS offer_ids
FROM members LEFT JOIN eligible USING (noon, pref_name)
GROUP BY noon, user_id
