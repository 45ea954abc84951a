,
counts AS (
    SELECT latitude, longitude, data, count(*) AS n, count(data) AS n_dated FROM prepared_surveys GROUP BY ALL
)
SELECT CAST(count(*) AS BIGINT) AS left_rows,
       CAST(coalesce(sum(greatest(coalesce(s.n, 0), 1)), 0) AS BIGINT) AS output_rows,
       CAST(coalesce(sum(coalesce(s.n_dated, 0)), 0) AS BIGINT) AS matched_rows,
       100.0::DOUBLE * (CAST(sum(coalesce(s.n_dated, 0)) AS DOUBLE) / nullif(CAST(sum(greatest(coalesce(s.n, 0), 1)) AS DOUBLE), 0)) AS match_rate_pct,
       100.0::DOUBLE * (CAST(count(*) FILTER (WHERE s.n > 0) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0)) AS left_coverage_pct
FROM prepared_accidents a LEFT JOIN counts s ON a.latitude IS NOT DISTINCT FROM s.latitude AND a.longitude IS NOT DISTINCT FROM s.longitude AND a.data_inversa IS NOT DISTINCT FROM s.data
