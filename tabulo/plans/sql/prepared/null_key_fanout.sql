,
counts AS (
    SELECT latitude, longitude, data, count(*) AS n, count(data) AS n_dated FROM prepared_surveys GROUP BY ALL
)
SELECT CAST(count(*) AS BIGINT) AS left_null_key_rows,
       CAST(coalesce(sum(greatest(coalesce(s.n, 0), 1)), 0) AS BIGINT) AS output_rows,
       CAST(coalesce(sum(coalesce(s.n, 0)), 0) AS BIGINT) AS null_key_matches,
       CAST(coalesce(sum(greatest(coalesce(s.n, 0), 1)), 0) - count(*) AS BIGINT) AS extra_rows
FROM prepared_accidents a LEFT JOIN counts s ON a.latitude IS NOT DISTINCT FROM s.latitude AND a.longitude IS NOT DISTINCT FROM s.longitude AND a.data_inversa IS NOT DISTINCT FROM s.data
WHERE a.latitude IS NULL OR a.longitude IS NULL OR a.data_inversa IS NULL
