-- Past and coming offers together.
SELECT 0 AS test, * FROM offers_train
UNION ALL
SELECT 1, * FROM offers_test
