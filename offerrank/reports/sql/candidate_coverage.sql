WITH scoped AS (
    SELECT user_id, offer_id, line_no, unnest([CASE WHEN warm THEN 'warm' ELSE 'cold' END, 'all']) AS "scope"
    FROM ${visit_candidates} LEFT JOIN roster USING (user_id)
)
SELECT "scope", count(user_id) AS n_rows,
       count(DISTINCT (user_id, offer_id)) FILTER (user_id IS NOT NULL) AS n_pairs,
       count(DISTINCT user_id) AS n_users, count(DISTINCT offer_id) AS n_offers,
       (SELECT count(*) FROM roster) - count(DISTINCT user_id) FILTER (line_no IS NOT NULL) AS roster_missing
FROM (VALUES ('warm'), ('cold'), ('all')) scopes("scope") LEFT JOIN scoped USING ("scope")
GROUP BY "scope"
