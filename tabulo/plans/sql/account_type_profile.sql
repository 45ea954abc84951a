WITH tokens AS MATERIALIZED (
    SELECT row_number() OVER () AS _rid, CAST(customer_id AS BIGINT) AS customer_id, CASE WHEN idade IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE idade END AS idade, CASE WHEN genero IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE genero END AS genero, CASE WHEN renda_mensal IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE renda_mensal END AS renda_mensal, CASE WHEN saldo_conta IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE saldo_conta END AS saldo_conta, CASE WHEN score_credito IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE score_credito END AS score_credito, CASE WHEN possui_cartao_credito IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE possui_cartao_credito END AS possui_cartao_credito, CASE WHEN tipo_conta IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE tipo_conta END AS tipo_conta, CASE WHEN usa_app_mobile IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE usa_app_mobile END AS usa_app_mobile, CASE WHEN participa_programa_fidelidade IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE participa_programa_fidelidade END AS participa_programa_fidelidade, CASE WHEN satisfacao_geral IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE satisfacao_geral END AS satisfacao_geral, CASE WHEN numero_transacoes_mes IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE numero_transacoes_mes END AS numero_transacoes_mes, CASE WHEN media_valor_transacao IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE media_valor_transacao END AS media_valor_transacao, CASE WHEN atrasos_pagamento IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE atrasos_pagamento END AS atrasos_pagamento, CASE WHEN churn IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE churn END AS churn FROM bank_customers
),
trimmed AS (
    SELECT _rid, customer_id, regexp_replace(idade, '^\s+|\s+$', '', 'g') AS idade, regexp_replace(genero, '^\s+|\s+$', '', 'g') AS genero, regexp_replace(renda_mensal, '^\s+|\s+$', '', 'g') AS renda_mensal, regexp_replace(saldo_conta, '^\s+|\s+$', '', 'g') AS saldo_conta, regexp_replace(score_credito, '^\s+|\s+$', '', 'g') AS score_credito, regexp_replace(possui_cartao_credito, '^\s+|\s+$', '', 'g') AS possui_cartao_credito, regexp_replace(tipo_conta, '^\s+|\s+$', '', 'g') AS tipo_conta, regexp_replace(usa_app_mobile, '^\s+|\s+$', '', 'g') AS usa_app_mobile, regexp_replace(participa_programa_fidelidade, '^\s+|\s+$', '', 'g') AS participa_programa_fidelidade, regexp_replace(satisfacao_geral, '^\s+|\s+$', '', 'g') AS satisfacao_geral, regexp_replace(numero_transacoes_mes, '^\s+|\s+$', '', 'g') AS numero_transacoes_mes, regexp_replace(media_valor_transacao, '^\s+|\s+$', '', 'g') AS media_valor_transacao, regexp_replace(atrasos_pagamento, '^\s+|\s+$', '', 'g') AS atrasos_pagamento, regexp_replace(churn, '^\s+|\s+$', '', 'g') AS churn FROM tokens
),
valued AS (
    SELECT _rid, customer_id, CASE WHEN (CASE WHEN regexp_matches(idade, '^([+-]?[0-9]+)([.]0+)?$') THEN TRY_CAST(regexp_extract(idade, '^([+-]?[0-9]+)([.]0+)?$', 1) AS INTEGER) END) >= 18 AND (CASE WHEN regexp_matches(idade, '^([+-]?[0-9]+)([.]0+)?$') THEN TRY_CAST(regexp_extract(idade, '^([+-]?[0-9]+)([.]0+)?$', 1) AS INTEGER) END) <= 100 THEN (CASE WHEN regexp_matches(idade, '^([+-]?[0-9]+)([.]0+)?$') THEN TRY_CAST(regexp_extract(idade, '^([+-]?[0-9]+)([.]0+)?$', 1) AS INTEGER) END) END AS idade, CASE WHEN translate(lower(genero), 'áàâãäåéèêëíìîïóòôõöúùûüçñý', 'aaaaaaeeeeiiiiooooouuuucny') = 'm' THEN 'M' WHEN translate(lower(genero), 'áàâãäåéèêëíìîïóòôõöúùûüçñý', 'aaaaaaeeeeiiiiooooouuuucny') = 'f' THEN 'F' END AS genero, CASE WHEN (CASE WHEN regexp_matches(renda_mensal, '^([+-]?[0-9]+)([.]([0-9]{1,3})[0-9]*)?$') THEN TRY_CAST(round(TRY_CAST(regexp_extract(renda_mensal, '^([+-]?[0-9]+)([.]([0-9]{1,3})[0-9]*)?$', 1) || '.' || rpad(regexp_extract(renda_mensal, '^([+-]?[0-9]+)([.]([0-9]{1,3})[0-9]*)?$', 3), 3, '0') AS DECIMAL(38,3)), 2) AS DECIMAL(16,2)) END) >= 0 THEN (CASE WHEN regexp_matches(renda_mensal, '^([+-]?[0-9]+)([.]([0-9]{1,3})[0-9]*)?$') THEN TRY_CAST(round(TRY_CAST(regexp_extract(renda_mensal, '^([+-]?[0-9]+)([.]([0-9]{1,3})[0-9]*)?$', 1) || '.' || rpad(regexp_extract(renda_mensal, '^([+-]?[0-9]+)([.]([0-9]{1,3})[0-9]*)?$', 3), 3, '0') AS DECIMAL(38,3)), 2) AS DECIMAL(16,2)) END) END AS renda_mensal, CASE WHEN (CASE WHEN regexp_matches(saldo_conta, '^([+-]?[0-9]+)([.]([0-9]{1,3})[0-9]*)?$') THEN TRY_CAST(round(TRY_CAST(regexp_extract(saldo_conta, '^([+-]?[0-9]+)([.]([0-9]{1,3})[0-9]*)?$', 1) || '.' || rpad(regexp_extract(saldo_conta, '^([+-]?[0-9]+)([.]([0-9]{1,3})[0-9]*)?$', 3), 3, '0') AS DECIMAL(38,3)), 2) AS DECIMAL(16,2)) END) >= 0 THEN (CASE WHEN regexp_matches(saldo_conta, '^([+-]?[0-9]+)([.]([0-9]{1,3})[0-9]*)?$') THEN TRY_CAST(round(TRY_CAST(regexp_extract(saldo_conta, '^([+-]?[0-9]+)([.]([0-9]{1,3})[0-9]*)?$', 1) || '.' || rpad(regexp_extract(saldo_conta, '^([+-]?[0-9]+)([.]([0-9]{1,3})[0-9]*)?$', 3), 3, '0') AS DECIMAL(38,3)), 2) AS DECIMAL(16,2)) END) END AS saldo_conta, CASE WHEN (CASE WHEN regexp_matches(score_credito, '^([+-]?[0-9]+)([.]0+)?$') THEN TRY_CAST(regexp_extract(score_credito, '^([+-]?[0-9]+)([.]0+)?$', 1) AS INTEGER) END) >= 300 AND (CASE WHEN regexp_matches(score_credito, '^([+-]?[0-9]+)([.]0+)?$') THEN TRY_CAST(regexp_extract(score_credito, '^([+-]?[0-9]+)([.]0+)?$', 1) AS INTEGER) END) <= 850 THEN (CASE WHEN regexp_matches(score_credito, '^([+-]?[0-9]+)([.]0+)?$') THEN TRY_CAST(regexp_extract(score_credito, '^([+-]?[0-9]+)([.]0+)?$', 1) AS INTEGER) END) END AS score_credito, CASE WHEN translate(lower(possui_cartao_credito), 'áàâãäåéèêëíìîïóòôõöúùûüçñý', 'aaaaaaeeeeiiiiooooouuuucny') = 'sim' THEN 'Sim' WHEN translate(lower(possui_cartao_credito), 'áàâãäåéèêëíìîïóòôõöúùûüçñý', 'aaaaaaeeeeiiiiooooouuuucny') = 'nao' THEN 'Não' END AS possui_cartao_credito, CASE WHEN translate(lower(tipo_conta), 'áàâãäåéèêëíìîïóòôõöúùûüçñý', 'aaaaaaeeeeiiiiooooouuuucny') = 'corrente' THEN 'Corrente' WHEN translate(lower(tipo_conta), 'áàâãäåéèêëíìîïóòôõöúùûüçñý', 'aaaaaaeeeeiiiiooooouuuucny') = 'poupanca' THEN 'Poupança' WHEN translate(lower(tipo_conta), 'áàâãäåéèêëíìîïóòôõöúùûüçñý', 'aaaaaaeeeeiiiiooooouuuucny') = 'salario' THEN 'Salário' END AS tipo_conta, CASE WHEN translate(lower(usa_app_mobile), 'áàâãäåéèêëíìîïóòôõöúùûüçñý', 'aaaaaaeeeeiiiiooooouuuucny') = 'sim' THEN 'Sim' WHEN translate(lower(usa_app_mobile), 'áàâãäåéèêëíìîïóòôõöúùûüçñý', 'aaaaaaeeeeiiiiooooouuuucny') = 'nao' THEN 'Não' END AS usa_app_mobile, CASE WHEN translate(lower(participa_programa_fidelidade), 'áàâãäåéèêëíìîïóòôõöúùûüçñý', 'aaaaaaeeeeiiiiooooouuuucny') = 'sim' THEN 'Sim' WHEN translate(lower(participa_programa_fidelidade), 'áàâãäåéèêëíìîïóòôõöúùûüçñý', 'aaaaaaeeeeiiiiooooouuuucny') = 'nao' THEN 'Não' END AS participa_programa_fidelidade, CASE WHEN (CASE WHEN regexp_matches(satisfacao_geral, '^([+-]?[0-9]+)([.]0+)?$') THEN TRY_CAST(regexp_extract(satisfacao_geral, '^([+-]?[0-9]+)([.]0+)?$', 1) AS INTEGER) END) >= 0 AND (CASE WHEN regexp_matches(satisfacao_geral, '^([+-]?[0-9]+)([.]0+)?$') THEN TRY_CAST(regexp_extract(satisfacao_geral, '^([+-]?[0-9]+)([.]0+)?$', 1) AS INTEGER) END) <= 10 THEN (CASE WHEN regexp_matches(satisfacao_geral, '^([+-]?[0-9]+)([.]0+)?$') THEN TRY_CAST(regexp_extract(satisfacao_geral, '^([+-]?[0-9]+)([.]0+)?$', 1) AS INTEGER) END) END AS satisfacao_geral, CASE WHEN (CASE WHEN regexp_matches(numero_transacoes_mes, '^([+-]?[0-9]+)([.]0+)?$') THEN TRY_CAST(regexp_extract(numero_transacoes_mes, '^([+-]?[0-9]+)([.]0+)?$', 1) AS INTEGER) END) >= 0 THEN (CASE WHEN regexp_matches(numero_transacoes_mes, '^([+-]?[0-9]+)([.]0+)?$') THEN TRY_CAST(regexp_extract(numero_transacoes_mes, '^([+-]?[0-9]+)([.]0+)?$', 1) AS INTEGER) END) END AS numero_transacoes_mes, CASE WHEN (CASE WHEN regexp_matches(media_valor_transacao, '^([+-]?[0-9]+)([.]([0-9]{1,3})[0-9]*)?$') THEN TRY_CAST(round(TRY_CAST(regexp_extract(media_valor_transacao, '^([+-]?[0-9]+)([.]([0-9]{1,3})[0-9]*)?$', 1) || '.' || rpad(regexp_extract(media_valor_transacao, '^([+-]?[0-9]+)([.]([0-9]{1,3})[0-9]*)?$', 3), 3, '0') AS DECIMAL(38,3)), 2) AS DECIMAL(16,2)) END) >= 0 THEN (CASE WHEN regexp_matches(media_valor_transacao, '^([+-]?[0-9]+)([.]([0-9]{1,3})[0-9]*)?$') THEN TRY_CAST(round(TRY_CAST(regexp_extract(media_valor_transacao, '^([+-]?[0-9]+)([.]([0-9]{1,3})[0-9]*)?$', 1) || '.' || rpad(regexp_extract(media_valor_transacao, '^([+-]?[0-9]+)([.]([0-9]{1,3})[0-9]*)?$', 3), 3, '0') AS DECIMAL(38,3)), 2) AS DECIMAL(16,2)) END) END AS media_valor_transacao, CASE WHEN (CASE WHEN regexp_matches(atrasos_pagamento, '^([+-]?[0-9]+)([.]0+)?$') THEN TRY_CAST(regexp_extract(atrasos_pagamento, '^([+-]?[0-9]+)([.]0+)?$', 1) AS INTEGER) END) >= 0 THEN (CASE WHEN regexp_matches(atrasos_pagamento, '^([+-]?[0-9]+)([.]0+)?$') THEN TRY_CAST(regexp_extract(atrasos_pagamento, '^([+-]?[0-9]+)([.]0+)?$', 1) AS INTEGER) END) END AS atrasos_pagamento, CASE WHEN translate(lower(churn), 'áàâãäåéèêëíìîïóòôõöúùûüçñý', 'aaaaaaeeeeiiiiooooouuuucny') = 'sim' THEN 'Sim' WHEN translate(lower(churn), 'áàâãäåéèêëíìîïóòôõöúùûüçñý', 'aaaaaaeeeeiiiiooooouuuucny') = 'nao' THEN 'Não' END AS churn FROM trimmed
),
prepared AS (
    SELECT p.*, list_filter([CASE WHEN t.idade IS NOT NULL AND p.idade IS NULL THEN 'idade' END, CASE WHEN t.genero IS NOT NULL AND p.genero IS NULL THEN 'genero' END, CASE WHEN t.renda_mensal IS NOT NULL AND p.renda_mensal IS NULL THEN 'renda_mensal' END, CASE WHEN t.saldo_conta IS NOT NULL AND p.saldo_conta IS NULL THEN 'saldo_conta' END, CASE WHEN t.score_credito IS NOT NULL AND p.score_credito IS NULL THEN 'score_credito' END, CASE WHEN t.possui_cartao_credito IS NOT NULL AND p.possui_cartao_credito IS NULL THEN 'possui_cartao_credito' END, CASE WHEN t.tipo_conta IS NOT NULL AND p.tipo_conta IS NULL THEN 'tipo_conta' END, CASE WHEN t.usa_app_mobile IS NOT NULL AND p.usa_app_mobile IS NULL THEN 'usa_app_mobile' END, CASE WHEN t.participa_programa_fidelidade IS NOT NULL AND p.participa_programa_fidelidade IS NULL THEN 'participa_programa_fidelidade' END, CASE WHEN t.satisfacao_geral IS NOT NULL AND p.satisfacao_geral IS NULL THEN 'satisfacao_geral' END, CASE WHEN t.numero_transacoes_mes IS NOT NULL AND p.numero_transacoes_mes IS NULL THEN 'numero_transacoes_mes' END, CASE WHEN t.media_valor_transacao IS NOT NULL AND p.media_valor_transacao IS NULL THEN 'media_valor_transacao' END, CASE WHEN t.atrasos_pagamento IS NOT NULL AND p.atrasos_pagamento IS NULL THEN 'atrasos_pagamento' END, CASE WHEN t.churn IS NOT NULL AND p.churn IS NULL THEN 'churn' END], lambda x: x IS NOT NULL) AS broken_rules FROM valued p JOIN trimmed t USING (_rid)
),
labelled AS (
    SELECT *, CASE WHEN idade >= 18 AND idade <= 25 THEN '18-25' WHEN idade >= 26 AND idade <= 35 THEN '26-35' WHEN idade >= 36 AND idade <= 50 THEN '36-50' WHEN idade >= 51 AND idade <= 65 THEN '51-65' WHEN idade >= 66 THEN '65+' END AS faixa_etaria FROM prepared
),
cuts AS (
    SELECT quantile_cont(CAST(renda_mensal AS DOUBLE), 1/3) AS c1, quantile_cont(CAST(renda_mensal AS DOUBLE), 2/3) AS c2 FROM prepared
),
segmented AS (
    SELECT l.*, CASE WHEN l.renda_mensal IS NULL THEN NULL WHEN CAST(l.renda_mensal AS DOUBLE) <= c.c1 THEN 'Básico'
                     WHEN CAST(l.renda_mensal AS DOUBLE) <= c.c2 THEN 'Intermediário' ELSE 'Premium' END AS segmento_financeiro
    FROM labelled l, cuts c
)
SELECT tipo_conta, CAST(count(*) AS BIGINT) AS clientes, CAST(avg(saldo_conta) AS DOUBLE) AS saldo_medio,
       CAST(avg(renda_mensal) AS DOUBLE) AS renda_media, CAST(avg(score_credito) AS DOUBLE) AS score_medio
FROM prepared WHERE tipo_conta IS NOT NULL GROUP BY tipo_conta
