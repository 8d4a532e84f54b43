SELECT test, offer_id, count(user_id) AS members, count(*) FILTER (u.pref_name = o.pref_name) AS local_members
FROM ${all_offers} o
LEFT JOIN users u ON u.reg_date <= o.dispend AND coalesce(u.withdraw_date, TIMESTAMP 'infinity') >= o.dispfrom
GROUP BY test, offer_id
