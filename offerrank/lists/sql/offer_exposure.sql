WITH offers AS (
    SELECT offer_id, count(rank) AS n_lists, count(*) FILTER (rank = 1) AS n_first, avg(rank) AS mean_rank
    FROM offers_test LEFT JOIN ${content_profile_top10} USING (offer_id)
    GROUP BY offer_id
)
SELECT *, n_lists / nullif(sum(n_lists) OVER (), 0) AS slot_share,
       row_number() OVER by_exposure::INT AS exposure_rank,
       sum(n_lists) OVER by_exposure / nullif(sum(n_lists) OVER (), 0) AS cumulative_share
FROM offers
WINDOW by_exposure AS (ORDER BY n_lists DESC, offer_id)
