, surveys AS (
    SELECT upper(trim(uf)) AS uf, TRY_CAST(regexp_extract(trim(rodovia), '^([Bb][Rr]-?)?([0-9]+)$', 2) AS BIGINT) AS br,
           TRY_CAST(replace(trim(km_inicial), ',', '.') AS DOUBLE) AS a, TRY_CAST(replace(trim(km_final), ',', '.') AS DOUBLE) AS b,
           TRY_CAST(replace(trim(icm), ',', '.') AS DOUBLE) AS icm
    FROM (SELECT DISTINCT * EXCLUDE (arquivo_origem) FROM prepared_surveys)
),
accidents AS (
    SELECT id, mortos, upper(trim(uf)) AS uf, br, CAST(floor(TRY_CAST(replace(trim(km), ',', '.') AS DOUBLE) / 10) * 10 AS BIGINT) AS km_trecho
    FROM prepared_accidents
),
stretches AS (
    SELECT uf, br, km_trecho, count(DISTINCT id) AS acidentes, count(DISTINCT id) FILTER (mortos > 0) AS acidentes_fatais
    FROM accidents WHERE id IS NOT NULL AND uf IS NOT NULL AND br IS NOT NULL AND km_trecho IS NOT NULL
    GROUP BY uf, br, km_trecho
)
SELECT t.uf, t.br, km_trecho, acidentes, acidentes_fatais,
       1 + (SELECT count(*) FROM stretches o WHERE (o.acidentes_fatais, o.acidentes) > (t.acidentes_fatais, t.acidentes)) AS posicao,
       count(s.uf) AS levantamentos, avg(s.icm) AS icm_medio
FROM stretches t LEFT JOIN surveys s
ON t.uf = s.uf AND t.br = s.br AND s.a IS NOT NULL AND s.b IS NOT NULL AND least(s.a, s.b) < km_trecho + 10 AND greatest(s.a, s.b) >= km_trecho
GROUP BY ALL
