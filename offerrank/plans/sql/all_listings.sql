-- The listing areas of past and coming offers together.
SELECT 0 AS test, * FROM offer_areas_train
UNION ALL
SELECT 1, * FROM offer_areas_test
