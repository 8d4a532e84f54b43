WITH seen AS ${visit_counters}
SELECT * EXCLUDE (test) FROM ${visit_rows} WHERE test = 0
