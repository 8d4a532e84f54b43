WITH lines AS ${list_lines}
SELECT delivery, file_id, line_no, user_id, unnest(list_filter([
    if(line_no = 1 AND replace(regexp_replace(line, '^\x{FEFF}', ''), '"', '') <> 'USER_ID_hash,PURCHASED_COUPONS',
       'bad_header', NULL),
    if(is_bad, 'bad_line', NULL),
    if(is_record AND NOT on_roster, 'unknown_user', NULL),
    if(is_record AND NOT is_last, 'superseded', NULL),
    if(is_record AND len(ids) > 10, 'too_long', NULL),
    if(is_record AND list_unique(ids) < len(ids), 'repeated_offer', NULL),
    if(is_record AND NOT list_has_all(known, ids), 'unknown_offer', NULL)
], lambda name: name IS NOT NULL)) AS problem
FROM (SELECT *, user_id IN (SELECT user_id FROM roster) AS on_roster FROM lines),
     (SELECT coalesce(list(offer_id), []) AS known FROM offers_test)
UNION ALL
SELECT delivery, NULL, NULL, user_id, 'missing_user'
FROM (SELECT DISTINCT delivery FROM list_files) CROSS JOIN roster ANTI JOIN lines USING (delivery, user_id)
