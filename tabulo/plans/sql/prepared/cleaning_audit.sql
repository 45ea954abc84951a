SELECT 'acidentes' AS dataset,
       CAST((SELECT count(*) FROM accident_typed) AS BIGINT) AS rows_in,
       CAST((SELECT count(*) FROM accident_typed) - (SELECT count(*) FROM accident_nonblank) AS BIGINT) AS blank_removed,
       CAST((SELECT count(*) FROM accident_nonblank) - (SELECT count(*) FROM accident_distinct) AS BIGINT) AS duplicates_removed,
       CAST((SELECT count(*) FROM accident_distinct) AS BIGINT) AS rows_out
UNION ALL
SELECT 'levantamentos',
       CAST((SELECT count(*) FROM survey_typed) AS BIGINT),
       CAST((SELECT count(*) FROM survey_typed) - (SELECT count(*) FROM survey_nonblank) AS BIGINT),
       CAST((SELECT count(*) FROM survey_nonblank) - (SELECT count(*) FROM survey_distinct) AS BIGINT),
       CAST((SELECT count(*) FROM survey_distinct) AS BIGINT)
