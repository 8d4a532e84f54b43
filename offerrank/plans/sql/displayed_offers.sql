-- Every purchase with every offer then on display; the pool is what is open and not bought.
SELECT p.*, o.offer_id,
       b.offer_id IS NOT NULL AS is_bought,
       coalesce(u.reg_date <= o.dispend AND (u.withdraw_date IS NULL OR u.withdraw_date >= o.dispfrom),
                false) AS is_open
FROM ${first_lines} p
LEFT JOIN offers_train o ON p.i_date >= o.dispfrom AND p.i_date <= o.dispend
LEFT JOIN ${bought_pairs} b ON b.user_id = p.user_id AND b.offer_id = o.offer_id
LEFT JOIN users u ON u.user_id = p.user_id
