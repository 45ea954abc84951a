SELECT * FROM accident_distinct
