SELECT raw, CASE WHEN regexp_matches(replace(regexp_replace(raw, '\s', '', 'g'), ',', '.'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN round_even(TRY_CAST(replace(regexp_replace(raw, '\s', '', 'g'), ',', '.') AS DOUBLE) * 100000.0, 0) / 100000.0 END AS value FROM (
    SELECT latitude AS raw FROM accident_rows WHERE latitude IS NOT NULL
    UNION SELECT longitude FROM accident_rows WHERE longitude IS NOT NULL
    UNION SELECT latitude FROM survey_rows WHERE latitude IS NOT NULL
    UNION SELECT longitude FROM survey_rows WHERE longitude IS NOT NULL)
