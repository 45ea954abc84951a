,
enriched AS (SELECT a.id, a.data_inversa, a.dia_semana, a.horario, a.uf, a.br, a.km, a.municipio, a.causa_principal, a.causa_acidente, a.ordem_tipo_acidente, a.tipo_acidente, a.classificacao_acidente, a.fase_dia, a.sentido_via, a.condicao_metereologica, a.tipo_pista, a.tracado_via, a.uso_solo, a.id_veiculo, a.tipo_veiculo, a.marca, a.ano_fabricacao_veiculo, a.estado_fisico, a.idade, a.sexo, a.ilesos, a.feridos_leves, a.feridos_graves, a.mortos, a.latitude, a.longitude, s.uf AS uf_dnit, s.rodovia, s.km_inicial, s.km_final, s.extensao_km, s.data, s.icmnp, s.arquivo_origem, s.observacao, s.icc, s.icp, s.icm FROM prepared_accidents a LEFT JOIN prepared_surveys s ON a.latitude = s.latitude AND a.longitude = s.longitude AND a.data_inversa = s.data)
SELECT faixa_icm, classificacao_acidente, CAST(sum(linhas) AS BIGINT) AS linhas, CAST(count(DISTINCT id) AS BIGINT) AS acidentes,
       CAST(coalesce(sum(mortos), 0) AS BIGINT) AS mortos, CAST(coalesce(sum(feridos_graves), 0) AS BIGINT) AS feridos_graves
FROM (
    SELECT faixa_icm, id, data_inversa, dia_semana, horario, uf, br, km, municipio, causa_principal, causa_acidente, ordem_tipo_acidente, tipo_acidente, classificacao_acidente, fase_dia, sentido_via, condicao_metereologica, tipo_pista, tracado_via, uso_solo, id_veiculo, tipo_veiculo, marca, ano_fabricacao_veiculo, estado_fisico, idade, sexo, ilesos, feridos_leves, feridos_graves, mortos, latitude, longitude, count(*) AS linhas FROM (
        SELECT e.*, CASE WHEN icm_v IS NULL THEN 'sem indice'
                         ELSE CAST(CAST(floor(icm_v / 20) * 20 AS INTEGER) AS VARCHAR) || '-' || CAST(CAST(floor(icm_v / 20) * 20 AS INTEGER) + 20 AS VARCHAR) END AS faixa_icm
        FROM (SELECT *, CASE WHEN regexp_matches(replace(regexp_replace(icm, '\s', '', 'g'), ',', '.'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                             THEN TRY_CAST(replace(regexp_replace(icm, '\s', '', 'g'), ',', '.') AS DOUBLE) END AS icm_v FROM enriched) e
        WHERE arquivo_origem IS NOT NULL) GROUP BY ALL
) GROUP BY faixa_icm, classificacao_acidente
