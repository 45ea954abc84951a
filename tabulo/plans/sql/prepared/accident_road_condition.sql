, surveys AS (
    SELECT row_number() OVER () AS survey, latitude, longitude, data, TRY_CAST(replace(trim(icm), ',', '.') AS DOUBLE) AS icm
    FROM (SELECT DISTINCT * EXCLUDE (arquivo_origem) FROM prepared_surveys)
),
matched AS (
    SELECT DISTINCT a.id, s.survey, s.icm FROM prepared_accidents a JOIN surveys s
    ON a.latitude = s.latitude AND a.longitude = s.longitude AND a.data_inversa = s.data
),
conditions AS (
    SELECT id, count(*) AS n, avg(icm) AS icm FROM matched GROUP BY id
)
SELECT id, min(data_inversa) AS data_inversa, count(*) AS linhas, count(DISTINCT id_veiculo) AS veiculos,
       CAST(coalesce(sum(mortos), 0) AS BIGINT) AS mortos, CAST(coalesce(sum(feridos_graves), 0) AS BIGINT) AS feridos_graves,
       coalesce(any_value(n), 0) AS levantamentos, any_value(icm) AS icm_medio
FROM prepared_accidents LEFT JOIN conditions USING (id)
WHERE id IS NOT NULL GROUP BY id
