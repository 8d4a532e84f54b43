WITH numbered AS (
    SELECT delivery, file_id, unnest(lines) AS line, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM list_files)
)
SELECT *, string_split(replace(line, '"', ''), ',') AS fields, line_no > 1 AND len(fields) = 2 AS is_record,
       line_no > 1 AND line <> '' AND NOT is_record AS is_bad, if(is_record, fields[1], NULL) AS user_id,
       regexp_extract_all(fields[2], '[^ ]+') AS ids,
       row_number() OVER (PARTITION BY delivery, user_id ORDER BY file_id DESC, line_no DESC) = 1 AS is_last
FROM numbered
