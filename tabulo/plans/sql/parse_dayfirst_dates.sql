SELECT raw, CASE WHEN regexp_matches(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN TRY_CAST(regexp_extract(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN TRY_CAST(regexp_extract(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) END AS parsed FROM (
    SELECT data_inversa AS raw FROM accident_rows WHERE data_inversa IS NOT NULL
    UNION
    SELECT data AS raw FROM survey_rows WHERE data IS NOT NULL)
