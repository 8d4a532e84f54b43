SELECT delivery, bad_lines, count(*) FILTER (is_listed) AS n_listed, count(*) FILTER (len(wanted) > 0) AS n_buyers,
       CAST(coalesce(sum(len(places)), 0) AS BIGINT) AS hits, avg(precision) AS map_at_10
FROM (SELECT delivery, count(*) FILTER (is_bad) AS bad_lines FROM ${list_lines} GROUP BY delivery)
LEFT JOIN ${judged_deliveries} USING (delivery)
GROUP BY delivery, bad_lines
