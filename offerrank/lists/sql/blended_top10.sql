WITH near AS ${nearest_offers},
profile AS ${content_profile_top10},
tally AS (
    SELECT user_id, offer_id, coalesce(11 - n.rank, 0) + coalesce(11 - p.rank, 0) AS points,
           n.rank AS near_rank, p.rank AS profile_rank
    FROM near n FULL JOIN profile p USING (user_id, offer_id)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY points DESC, offer_id)::INT AS rank,
       offer_id, points, near_rank, profile_rank
FROM tally SEMI JOIN roster USING (user_id)
QUALIFY rank <= 10
