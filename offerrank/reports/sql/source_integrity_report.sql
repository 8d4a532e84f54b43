WITH offers AS ${all_offers},
listings AS ${all_listings},
verdicts AS (
    SELECT unnest(['purchase_unknown_user', 'purchase_unknown_offer', 'purchase_outside_display',
                   'purchase_shared_id']) AS "rule",
           count(*) AS checked_rows,
           unnest([count(*) FILTER (user_id NOT IN (SELECT user_id FROM users)),
                   count(*) FILTER (dispfrom IS NULL),
                   count(*) FILTER (i_date < dispfrom OR i_date > dispend),
                   count(*) FILTER (lines > 1)]) AS bad_rows
    FROM (SELECT *, count(*) OVER (PARTITION BY purchase_id) AS lines FROM purchases) LEFT JOIN offers USING (offer_id)
    UNION ALL
    SELECT unnest(['visit_no_user', 'visit_unknown_user', 'visit_unknown_offer']), count(*),
           unnest([count(*) FILTER (user_id IS NULL),
                   count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM users)),
                   count(*) FILTER (offer_id NOT IN (SELECT offer_id FROM offers))])
    FROM visits
    UNION ALL
    SELECT unnest(['listing_unknown_offer', 'listing_unlocated']), count(*),
           unnest([count(*) FILTER (offer_id NOT IN (SELECT offer_id FROM offers)),
                   count(*) FILTER (latitude IS NULL)])
    FROM listings LEFT JOIN locations USING (pref_name)
    UNION ALL
    SELECT unnest(['offer_unlisted', 'offer_unlocated', 'offer_display_backwards']), count(*),
           unnest([count(*) FILTER (offer_id NOT IN (SELECT offer_id FROM listings)),
                   count(*) FILTER (latitude IS NULL),
                   count(*) FILTER (dispend < dispfrom)])
    FROM offers LEFT JOIN locations USING (pref_name)
    UNION ALL
    SELECT unnest(['user_unlocated', 'user_membership_backwards', 'user_not_on_roster']), count(*),
           unnest([count(*) FILTER (latitude IS NULL),
                   count(*) FILTER (withdraw_date < reg_date),
                   count(*) FILTER (user_id NOT IN (SELECT user_id FROM roster))])
    FROM users LEFT JOIN locations USING (pref_name)
    UNION ALL
    SELECT 'roster_unknown_user', count(*), count(*) FILTER (user_id NOT IN (SELECT user_id FROM users)) FROM roster
)
SELECT * FROM verdicts
