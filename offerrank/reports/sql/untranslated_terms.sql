WITH dictionaries(column_name, dictionary) AS (
    VALUES ('capsule_text', 'capsule_text'), ('genre_name', 'genre'), ('large_area_name', 'big_area_name'),
           ('pref_name', 'pref'), ('small_area_name', 'small_area_name'), ('prefectual_office', 'pref_office')
)
SELECT table_name, column_name, term, d.dictionary, count(*) AS n_rows
FROM ${text_cells} JOIN dictionaries d USING (column_name)
ANTI JOIN translations t ON t.dictionary = d.dictionary AND t.jpn = term
GROUP BY ALL
