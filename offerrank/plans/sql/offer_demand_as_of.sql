WITH sales AS (SELECT offer_id, min(i_date) AS sold_at FROM purchases GROUP BY purchase_id, offer_id),
demand AS (
    SELECT v.offer_id, v.i_date, count(sold_at) AS sales_before,
           count(*) FILTER (sold_at >= v.i_date - INTERVAL 24 HOURS) AS sales_24h, max(sold_at) AS last_sale
    FROM (SELECT DISTINCT offer_id, i_date FROM visits) v
    LEFT JOIN sales s ON s.offer_id = v.offer_id AND s.sold_at < v.i_date
    GROUP BY ALL
)
SELECT user_id, offer_id, i_date, purchase_flg, sales_before, sales_24h, last_sale
FROM visits JOIN demand USING (offer_id, i_date)
