WITH terms AS (SELECT DISTINCT * FROM translations),
bounded AS (
    SELECT * REPLACE (
        coalesce(validfrom, dispfrom) AS validfrom,
        coalesce(validend, TIMESTAMP '2262-04-11 23:47:16.854775') AS validend)
    FROM ${all_offers}
)
SELECT test, offer_id,
       coalesce(capsule.en, capsule_text, '-1') AS capsule_text,
       coalesce(genre.en, genre_name, '-1') AS genre_name,
       coalesce(price_rate, -1) AS price_rate,
       coalesce(catalog_price, -1) AS catalog_price,
       coalesce(discount_price, -1) AS discount_price,
       dispfrom, dispend, coalesce(dispperiod, -1) AS dispperiod, validfrom, validend,
       coalesce(validperiod, date_sub('day', validfrom, validend)) AS validperiod,
       coalesce(COLUMNS('^usable_date_.*'), -1)::TINYINT AS "\0",
       coalesce(large.en, large_area_name, '-1') AS large_area_name,
       coalesce(pref.en, o.pref_name, '-1') AS pref_name,
       coalesce(small.en, small_area_name, '-1') AS small_area_name,
       l.latitude, l.longitude
FROM bounded o
LEFT JOIN terms capsule ON capsule.dictionary = 'capsule_text' AND capsule.jpn = o.capsule_text
LEFT JOIN terms genre ON genre.dictionary = 'genre' AND genre.jpn = o.genre_name
LEFT JOIN terms large ON large.dictionary = 'big_area_name' AND large.jpn = o.large_area_name
LEFT JOIN terms pref ON pref.dictionary = 'pref' AND pref.jpn = o.pref_name
LEFT JOIN terms small ON small.dictionary = 'small_area_name' AND small.jpn = o.small_area_name
LEFT JOIN locations l ON l.pref_name = o.pref_name
