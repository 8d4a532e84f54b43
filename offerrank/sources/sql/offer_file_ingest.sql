WITH lines AS (
    SELECT file_id, generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS line
    FROM (SELECT file_id, regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS parts FROM offer_files)
),
split AS (
    SELECT *, CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') THEN list_transform(
               regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1),
               lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END)
           END AS fields
    FROM lines
),
records AS (
    SELECT r.file_id, r.line_no, r.fields, h.fields AS names, coalesce(len(r.fields) = len(h.fields), false) AS fits
    FROM split r JOIN split h ON h.file_id = r.file_id AND h.line_no = 1
    WHERE r.line_no > 1 AND r.line <> ''
),
cells AS (
    SELECT file_id, line_no, nullif(nullif(field, ''), 'NA') AS cell,
           CASE lower(title) WHEN 'coupon_id_hash' THEN 'offer_id' WHEN 'ken_name' THEN 'pref_name'
                ELSE lower(title) END AS name
    FROM (SELECT file_id, line_no, unnest(names) AS title, unnest(fields) AS field,
                 generate_subscripts(names, 1) AS place FROM records WHERE fits)
    QUALIFY row_number() OVER (PARTITION BY file_id, line_no, name ORDER BY place) = 1
),
checked AS (
    SELECT file_id, line_no, map(list(name), list(cell)) AS v,
           bool_or(cell IS NOT NULL AND NOT CASE column_type
               WHEN 'VARCHAR' THEN true
               WHEN 'BIGINT' THEN regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL
               WHEN 'TINYINT' THEN regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS TINYINT) IS NOT NULL
               ELSE regexp_full_match(cell, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                    AND cell[:4] <> '0000' AND try_cast(cell AS TIMESTAMP) IS NOT NULL
           END) AS unreadable
    FROM cells JOIN (DESCRIBE offers_train) ON column_name = name
    GROUP BY file_id, line_no
),
judged AS (
    SELECT file_id, line_no,
           CASE WHEN NOT fits THEN 'bad_shape' WHEN unreadable THEN 'bad_value'
                WHEN v['offer_id'] IS NULL OR v['dispfrom'] IS NULL OR v['dispend'] IS NULL THEN 'missing_required'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN v END AS o
    FROM records LEFT JOIN checked USING (file_id, line_no)
)
SELECT file_id, line_no, status,
       o['offer_id'] AS offer_id, o['capsule_text'] AS capsule_text, o['genre_name'] AS genre_name,
       o['price_rate']::BIGINT AS price_rate, o['catalog_price']::BIGINT AS catalog_price,
       o['discount_price']::BIGINT AS discount_price,
       o['dispfrom']::TIMESTAMP AS dispfrom, o['dispend']::TIMESTAMP AS dispend, o['dispperiod']::BIGINT AS dispperiod,
       o['validfrom']::TIMESTAMP AS validfrom, o['validend']::TIMESTAMP AS validend,
       o['validperiod']::BIGINT AS validperiod,
       o['usable_date_mon']::TINYINT AS usable_date_mon, o['usable_date_tue']::TINYINT AS usable_date_tue,
       o['usable_date_wed']::TINYINT AS usable_date_wed, o['usable_date_thu']::TINYINT AS usable_date_thu,
       o['usable_date_fri']::TINYINT AS usable_date_fri, o['usable_date_sat']::TINYINT AS usable_date_sat,
       o['usable_date_sun']::TINYINT AS usable_date_sun, o['usable_date_holiday']::TINYINT AS usable_date_holiday,
       o['usable_date_before_holiday']::TINYINT AS usable_date_before_holiday,
       o['large_area_name'] AS large_area_name, o['pref_name'] AS pref_name, o['small_area_name'] AS small_area_name
FROM judged
