SELECT table_name, column_name, term AS "value", count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS "share",
       row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, term)::INT AS rank
FROM ${text_cells}
WHERE table_name <> 'locations'
GROUP BY table_name, column_name, term
