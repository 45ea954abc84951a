WITH line_stats AS (
    SELECT file_id, count(*) AS lines FROM accident_rows GROUP BY file_id
    UNION ALL
    SELECT file_id, count(*) AS lines FROM survey_rows GROUP BY file_id
), d AS (
    SELECT f.*, CAST(coalesce(s.lines, 0) AS BIGINT) AS lines FROM source_files f LEFT JOIN line_stats s USING (file_id)
)
SELECT dataset, file_name,
       arg_max(file_id, (delivered_at, file_id)) AS file_id,
       arg_max(delivered_at, (delivered_at, file_id)) AS delivered_at,
       arg_max(encoding, (delivered_at, file_id)) AS encoding,
       arg_max(lines, (delivered_at, file_id)) AS lines,
       CAST(count(*) AS BIGINT) AS deliveries,
       CAST(sum(lines) - arg_max(lines, (delivered_at, file_id)) AS BIGINT) AS replaced_lines
FROM d GROUP BY dataset, file_name
