WITH cells AS (
    SELECT test, offer_id, unnest(range(5)) AS block,
           unnest(['capsule_text', 'genre_name', 'large_area_name', 'pref_name', 'small_area_name']) AS name,
           unnest([capsule_text, genre_name, large_area_name, pref_name, small_area_name]) AS level
    FROM ${all_offers}
),
vocabulary AS (
    SELECT *, (row_number() OVER (ORDER BY block, level) - 1)::INT AS slot
    FROM (SELECT DISTINCT block, level FROM cells WHERE test = 0 AND level IS NOT NULL)
)
SELECT test, offer_id, (SELECT count(*) FROM vocabulary)::INT AS vector_size,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots,
       coalesce(list(name || '_' || level ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_names
FROM cells LEFT JOIN vocabulary USING (block, level)
GROUP BY test, offer_id
