-- Users, with the most common prefecture in place of a missing one.
SELECT * REPLACE (coalesce(pref_name, (
    SELECT pref_name FROM users WHERE pref_name IS NOT NULL
    GROUP BY pref_name ORDER BY count(*) DESC, pref_name LIMIT 1
)) AS pref_name)
FROM users
