WITH viewing AS (
    SELECT user_id, count(*) AS n_views, count(DISTINCT offer_id) AS offers_viewed,
           count(DISTINCT i_date::DATE) AS active_days, max(i_date) AS last_view
    FROM visits WHERE i_date < TIMESTAMP '2012-06-17' GROUP BY user_id
),
lines AS (
    SELECT p.*, o.discount_price, o.genre_name
    FROM (SELECT DISTINCT * FROM purchases WHERE i_date < TIMESTAMP '2012-06-17') p
    LEFT JOIN offers_train o USING (offer_id)
),
buying AS (
    SELECT user_id, count(DISTINCT purchase_id) AS n_purchases, max(i_date) AS last_purchase,
           sum(item_count * discount_price) AS spend
    FROM lines GROUP BY user_id
),
favourite AS (
    SELECT user_id, genre_name AS top_genre FROM lines WHERE genre_name IS NOT NULL GROUP BY user_id, genre_name
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(DISTINCT offer_id) DESC, genre_name) = 1
)
SELECT user_id, coalesce(n_views, 0) AS "views", coalesce(offers_viewed, 0) AS offers_viewed,
       coalesce(active_days, 0) AS active_days, last_view, coalesce(n_purchases, 0) AS n_purchases,
       last_purchase, coalesce(spend, 0)::BIGINT AS spend, top_genre
FROM users LEFT JOIN viewing USING (user_id) LEFT JOIN buying USING (user_id) LEFT JOIN favourite USING (user_id)
