WITH listings AS ${offer_listings},
cells AS (
    SELECT test, offer_id, unnest(range(5)) AS block,
           unnest([small_area_name, pref_name, capsule_text, genre_name, large_area_name]) AS level
    FROM listings
),
vocabulary AS (
    SELECT *, row_number() OVER (ORDER BY block, level) + 13 AS slot
    FROM (SELECT DISTINCT block, level FROM cells WHERE level IS NOT NULL)
),
numbers AS (
    SELECT DISTINCT test, offer_id, unnest(range(14)) AS slot,
           unnest([price_rate, catalog_price, discount_price, dispperiod, validperiod,
                   usable_date_mon, usable_date_tue, usable_date_wed, usable_date_thu, usable_date_fri,
                   usable_date_sat, usable_date_sun, usable_date_holiday, usable_date_before_holiday]) AS amount
    FROM listings
),
entries AS (
    SELECT test, offer_id, slot, coalesce(amount, -1) AS amount FROM numbers
    UNION ALL
    SELECT test, offer_id, slot, CASE WHEN block < 2 THEN count(*) ELSE 1 END
    FROM cells JOIN vocabulary USING (block, level)
    GROUP BY test, offer_id, slot, block
)
SELECT test, offer_id, (SELECT count(*) + 14 FROM vocabulary)::INT AS vector_size,
       coalesce(list(slot::INT ORDER BY slot) FILTER (amount <> 0), []) AS slots,
       coalesce(list(amount::DOUBLE ORDER BY slot) FILTER (amount <> 0), []) AS slot_values
FROM entries
GROUP BY test, offer_id
