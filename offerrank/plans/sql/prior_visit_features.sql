SELECT user_id, offer_id, i_date, purchase_flg,
       count(*) OVER pair AS pair_views,
       coalesce(sum(purchase_flg) OVER pair, 0)::BIGINT AS pair_purchases,
       (epoch_us(i_date) - max(epoch_us(i_date)) OVER pair) // 1000000 AS seconds_since_view,
       count(*) OVER past_week AS user_views_7d,
       coalesce(sum(purchase_flg) OVER person, 0)::BIGINT AS user_purchases
FROM visits
WHERE user_id IS NOT NULL
WINDOW pair AS (PARTITION BY user_id, offer_id ORDER BY i_date
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       person AS (PARTITION BY user_id ORDER BY i_date
                  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       past_week AS (PARTITION BY user_id ORDER BY i_date
                     RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
