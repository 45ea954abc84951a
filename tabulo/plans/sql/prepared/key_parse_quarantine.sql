SELECT dataset, column_name, raw, CAST(count(*) AS BIGINT) AS rows FROM (
SELECT 'acidentes' AS dataset, 'data_inversa' AS column_name, data_inversa AS raw FROM accident_distinct WHERE data_inversa IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(data_inversa, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN TRY_CAST(regexp_extract(regexp_replace(data_inversa, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(data_inversa, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(data_inversa, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(data_inversa, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN TRY_CAST(regexp_extract(regexp_replace(data_inversa, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(regexp_replace(data_inversa, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(data_inversa, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) END) IS NULL
UNION ALL
SELECT 'acidentes' AS dataset, 'latitude' AS column_name, latitude AS raw FROM accident_distinct WHERE latitude IS NOT NULL AND (CASE WHEN regexp_matches(replace(regexp_replace(latitude, '\s', '', 'g'), ',', '.'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN round_even(TRY_CAST(replace(regexp_replace(latitude, '\s', '', 'g'), ',', '.') AS DOUBLE) * 100000.0, 0) / 100000.0 END) IS NULL
UNION ALL
SELECT 'acidentes' AS dataset, 'longitude' AS column_name, longitude AS raw FROM accident_distinct WHERE longitude IS NOT NULL AND (CASE WHEN regexp_matches(replace(regexp_replace(longitude, '\s', '', 'g'), ',', '.'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN round_even(TRY_CAST(replace(regexp_replace(longitude, '\s', '', 'g'), ',', '.') AS DOUBLE) * 100000.0, 0) / 100000.0 END) IS NULL
UNION ALL
SELECT 'levantamentos' AS dataset, 'data' AS column_name, data AS raw FROM survey_distinct WHERE data IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN TRY_CAST(regexp_extract(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN TRY_CAST(regexp_extract(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) END) IS NULL
UNION ALL
SELECT 'levantamentos' AS dataset, 'latitude' AS column_name, latitude AS raw FROM survey_distinct WHERE latitude IS NOT NULL AND (CASE WHEN regexp_matches(replace(regexp_replace(latitude, '\s', '', 'g'), ',', '.'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN round_even(TRY_CAST(replace(regexp_replace(latitude, '\s', '', 'g'), ',', '.') AS DOUBLE) * 100000.0, 0) / 100000.0 END) IS NULL
UNION ALL
SELECT 'levantamentos' AS dataset, 'longitude' AS column_name, longitude AS raw FROM survey_distinct WHERE longitude IS NOT NULL AND (CASE WHEN regexp_matches(replace(regexp_replace(longitude, '\s', '', 'g'), ',', '.'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN round_even(TRY_CAST(replace(regexp_replace(longitude, '\s', '', 'g'), ',', '.') AS DOUBLE) * 100000.0, 0) / 100000.0 END) IS NULL
) GROUP BY ALL
