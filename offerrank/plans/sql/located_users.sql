SELECT u.user_id, u.reg_date,
       coalesce(u.withdraw_date, TIMESTAMP '2262-04-11 23:47:16.854775') AS withdraw_date,
       u.sex_id, CASE WHEN u.sex_id = 'f' THEN 1 ELSE 0 END AS is_female, u.age,
       u.pref_name, coalesce(t.en, u.pref_name) AS pref_en, l.latitude, l.longitude
FROM ${user_homes} u
LEFT JOIN (SELECT DISTINCT * FROM translations) t ON t.dictionary = 'pref' AND t.jpn = u.pref_name
LEFT JOIN locations l ON l.pref_name = u.pref_name
