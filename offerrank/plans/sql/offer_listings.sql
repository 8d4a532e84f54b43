WITH steps AS (
    SELECT *,
           pow(2, floor(log2(greatest(abs(latitude), pow(2, -14)))) - 10) AS north,
           pow(2, floor(log2(greatest(abs(longitude), pow(2, -14)))) - 10) AS east
    FROM locations
),
filled AS (
    SELECT test, offer_id, capsule_text, genre_name, large_area_name, price_rate, catalog_price,
           discount_price, dispfrom, dispperiod, coalesce(validperiod, 365) AS validperiod,
           coalesce(COLUMNS('^usable_date_.*'), -1)::TINYINT AS "\0"
    FROM ${all_offers}
)
SELECT a.*,
       round_even(latitude / north, 0) * north AS latitude,
       round_even(longitude / east, 0) * east AS longitude,
       o.* EXCLUDE (test, offer_id)
FROM ${all_listings} a
LEFT JOIN steps s ON s.pref_name = a.pref_name
LEFT JOIN filled o ON o.test = a.test AND o.offer_id = a.offer_id
