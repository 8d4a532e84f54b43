-- Every coming offer with every past offer that shares an attribute with it.
SELECT n.offer_id, o.offer_id AS past_offer_id,
       len(list_filter([n.capsule_text = o.capsule_text, n.genre_name = o.genre_name,
                        n.large_area_name = o.large_area_name, n.pref_name = o.pref_name,
                        n.small_area_name = o.small_area_name], lambda same: same))::INT AS matches,
       abs(n.discount_price - o.discount_price) AS price_gap
FROM offers_test n, offers_train o
WHERE matches > 0
