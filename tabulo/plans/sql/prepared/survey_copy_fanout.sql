,
lines AS (SELECT DISTINCT uf, rodovia, km_inicial, km_final, extensao_km, data, latitude, longitude, icmnp, observacao, icc, icp, icm, arquivo_origem FROM prepared_surveys)
SELECT a.arquivo_origem AS arquivo_a, b.arquivo_origem AS arquivo_b, CAST(count(*) AS BIGINT) AS shared_rows
FROM lines a JOIN lines b ON a.uf IS NOT DISTINCT FROM b.uf AND a.rodovia IS NOT DISTINCT FROM b.rodovia AND a.km_inicial IS NOT DISTINCT FROM b.km_inicial AND a.km_final IS NOT DISTINCT FROM b.km_final AND a.extensao_km IS NOT DISTINCT FROM b.extensao_km AND a.data IS NOT DISTINCT FROM b.data AND a.latitude IS NOT DISTINCT FROM b.latitude AND a.longitude IS NOT DISTINCT FROM b.longitude AND a.icmnp IS NOT DISTINCT FROM b.icmnp AND a.observacao IS NOT DISTINCT FROM b.observacao AND a.icc IS NOT DISTINCT FROM b.icc AND a.icp IS NOT DISTINCT FROM b.icp AND a.icm IS NOT DISTINCT FROM b.icm AND a.arquivo_origem < b.arquivo_origem
GROUP BY ALL
