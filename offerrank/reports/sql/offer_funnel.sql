WITH counts AS (
    SELECT offer_id, discount_price,
           (SELECT count(*) FROM offer_areas_train a WHERE a.offer_id = o.offer_id) AS listings,
           (SELECT count(*) FROM visits v WHERE v.offer_id = o.offer_id) AS "views",
           (SELECT count(DISTINCT user_id) FROM visits v WHERE v.offer_id = o.offer_id) AS viewers,
           (SELECT count(DISTINCT user_id) FROM purchases p WHERE p.offer_id = o.offer_id) AS buyers,
           (SELECT count(DISTINCT user_id) FROM (SELECT * FROM purchases SEMI JOIN visits USING (user_id, offer_id)) p
            WHERE p.offer_id = o.offer_id) AS viewing_buyers,
           (SELECT coalesce(sum(item_count), 0)::BIGINT FROM (SELECT DISTINCT * FROM purchases) p
            WHERE p.offer_id = o.offer_id) AS units
    FROM offers_train o
)
SELECT offer_id, listings, "views", viewers, buyers, viewing_buyers,
       viewing_buyers / nullif(viewers, 0) AS "conversion", units, units * discount_price AS revenue
FROM counts
