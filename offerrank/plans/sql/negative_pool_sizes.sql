SELECT purchase_id, user_id, i_date,
       count(offer_id) AS on_display,
       count(*) FILTER (is_bought) AS ever_bought,
       count(*) FILTER (is_open) AS while_member,
       count(*) FILTER (is_open AND NOT is_bought) AS pool_size,
       pool_size < 9 AS is_short
FROM ${displayed_offers}
GROUP BY purchase_id, user_id, i_date
