WITH terms AS (SELECT DISTINCT * FROM translations), flows AS (
    SELECT line.small_area_name AS buyer_area, pref_name AS shop_pref, count(DISTINCT purchase_id) AS n_purchases,
           count(DISTINCT user_id) AS buyers, CAST(coalesce(sum(item_count), 0) AS BIGINT) AS units
    FROM (SELECT DISTINCT * FROM purchases) AS line JOIN offers_train USING (offer_id)
    GROUP BY ALL
)
SELECT buyer_area, shop_pref, coalesce(area.en, buyer_area) AS buyer_area_en, coalesce(pref.en, shop_pref) AS shop_pref_en,
       coalesce(office.en, prefectual_office) AS shop_office_en, n_purchases, buyers, units,
       n_purchases / sum(n_purchases) OVER (PARTITION BY buyer_area) AS area_share
FROM flows
LEFT JOIN locations ON pref_name = shop_pref
LEFT JOIN terms AS area ON area.dictionary = 'small_area_name' AND area.jpn = buyer_area
LEFT JOIN terms AS pref ON pref.dictionary = 'pref' AND pref.jpn = shop_pref
LEFT JOIN terms AS office ON office.dictionary = 'pref_office' AND office.jpn = prefectual_office
