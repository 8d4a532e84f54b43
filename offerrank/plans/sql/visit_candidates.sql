WITH warm_rows AS (
    WITH seen AS ${visit_counters}
    SELECT * EXCLUDE (test) FROM ${visit_rows} WHERE test = 1
),
nearby_rows AS (
    WITH seen AS (
        SELECT user_id, offer_id, 0::TINYINT AS purchase_flg,
               0::BIGINT AS purchase_cumsum, 0::BIGINT AS visit_cumcount
        FROM users, (SELECT DISTINCT offer_id FROM offer_areas_test)
    )
    SELECT * EXCLUDE (test) FROM ${visit_rows}
)
SELECT *, true AS warm FROM warm_rows
UNION ALL
SELECT *, false FROM nearby_rows ANTI JOIN warm_rows USING (user_id, offer_id)
