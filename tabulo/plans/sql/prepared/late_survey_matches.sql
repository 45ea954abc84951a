,
accident_first_seen AS (
    SELECT t.id, t.data_inversa, t.dia_semana, t.horario, t.uf, t.br, t.km, t.municipio, t.causa_principal, t.causa_acidente, t.ordem_tipo_acidente, t.tipo_acidente, t.classificacao_acidente, t.fase_dia, t.sentido_via, t.condicao_metereologica, t.tipo_pista, t.tracado_via, t.uso_solo, t.id_veiculo, t.tipo_veiculo, t.marca, t.ano_fabricacao_veiculo, t.estado_fisico, t.idade, t.sexo, t.ilesos, t.feridos_leves, t.feridos_graves, t.mortos, t.latitude, t.longitude, min(c.delivered_at) AS accident_at
    FROM accident_typed t JOIN catalog c ON c.file_name = t.arquivo_origem AND c.dataset = 'acidentes' AND c.kept
    WHERE t.id IS NOT NULL OR t.data_inversa IS NOT NULL OR t.dia_semana IS NOT NULL OR t.horario IS NOT NULL OR t.uf IS NOT NULL OR t.br IS NOT NULL OR t.km IS NOT NULL OR t.municipio IS NOT NULL OR t.causa_principal IS NOT NULL OR t.causa_acidente IS NOT NULL OR t.ordem_tipo_acidente IS NOT NULL OR t.tipo_acidente IS NOT NULL OR t.classificacao_acidente IS NOT NULL OR t.fase_dia IS NOT NULL OR t.sentido_via IS NOT NULL OR t.condicao_metereologica IS NOT NULL OR t.tipo_pista IS NOT NULL OR t.tracado_via IS NOT NULL OR t.uso_solo IS NOT NULL OR t.id_veiculo IS NOT NULL OR t.tipo_veiculo IS NOT NULL OR t.marca IS NOT NULL OR t.ano_fabricacao_veiculo IS NOT NULL OR t.estado_fisico IS NOT NULL OR t.idade IS NOT NULL OR t.sexo IS NOT NULL OR t.ilesos IS NOT NULL OR t.feridos_leves IS NOT NULL OR t.feridos_graves IS NOT NULL OR t.mortos IS NOT NULL OR t.latitude IS NOT NULL OR t.longitude IS NOT NULL
    GROUP BY ALL
),
left_keys AS (
    SELECT CASE WHEN regexp_matches(regexp_replace(data_inversa, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN TRY_CAST(regexp_extract(regexp_replace(data_inversa, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(data_inversa, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(data_inversa, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(data_inversa, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN TRY_CAST(regexp_extract(regexp_replace(data_inversa, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(regexp_replace(data_inversa, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(data_inversa, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) END AS data_inversa, CASE WHEN regexp_matches(replace(regexp_replace(latitude, '\s', '', 'g'), ',', '.'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN round_even(TRY_CAST(replace(regexp_replace(latitude, '\s', '', 'g'), ',', '.') AS DOUBLE) * 100000.0, 0) / 100000.0 END AS latitude, CASE WHEN regexp_matches(replace(regexp_replace(longitude, '\s', '', 'g'), ',', '.'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN round_even(TRY_CAST(replace(regexp_replace(longitude, '\s', '', 'g'), ',', '.') AS DOUBLE) * 100000.0, 0) / 100000.0 END AS longitude, accident_at
    FROM accident_first_seen
),
right_keys AS (
    SELECT s.latitude, s.longitude, s.data, s.arquivo_origem, c.delivered_at AS survey_at
    FROM prepared_surveys s JOIN current_files c ON c.file_name = s.arquivo_origem AND c.dataset = 'levantamentos'
)
SELECT r.arquivo_origem,
       CAST(count(*) AS BIGINT) AS matched_rows,
       CAST(count(*) FILTER (WHERE r.survey_at > l.accident_at) AS BIGINT) AS late_rows,
       CAST(coalesce(max(CASE WHEN r.survey_at > l.accident_at
            THEN floor((epoch_us(r.survey_at) - epoch_us(l.accident_at)) / 86400000000) END), 0) AS BIGINT) AS max_delay_days
FROM left_keys l JOIN right_keys r
  ON l.latitude IS NOT DISTINCT FROM r.latitude AND l.longitude IS NOT DISTINCT FROM r.longitude AND l.data_inversa IS NOT DISTINCT FROM r.data
GROUP BY r.arquivo_origem
