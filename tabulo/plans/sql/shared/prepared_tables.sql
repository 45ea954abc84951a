WITH current_files AS (
    SELECT * FROM source_files
    QUALIFY row_number() OVER (PARTITION BY dataset, file_name ORDER BY delivered_at DESC, file_id DESC) = 1
),
raw_fields AS (
    SELECT file_id, dataset, encoding, delivered_at, file_name,
           unnest(string_split(regexp_replace(hex(header_raw), '(..)', '\1 ', 'g'), '3B ')) AS fhex,
           generate_subscripts(string_split(regexp_replace(hex(header_raw), '(..)', '\1 ', 'g'), '3B '), 1) AS position
    FROM current_files
),
named_fields AS (
    SELECT *,
           CASE WHEN fhex = '' THEN 'Unnamed: ' || CAST(position - 1 AS VARCHAR)
                ELSE list_aggregate(list_transform(string_split(trim(fhex), ' '), lambda x: chr(CAST('0x' || x AS INTEGER))), 'string_agg', '')
           END AS header_name
    FROM raw_fields
),
kept_fields AS (
    SELECT *,
           decode(unhex(replace(array_to_string(regexp_extract_all(fhex, '([0-7][0-9A-F] |(C[2-9A-F]|D[0-9A-F]) [89AB][0-9A-F] |E0 [AB][0-9A-F] [89AB][0-9A-F] |E[1-9A-CEF] [89AB][0-9A-F] [89AB][0-9A-F] |ED [89][0-9A-F] [89AB][0-9A-F] |F0 [9AB][0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] |F[1-3] [89AB][0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] |F4 8[0-9A-F] [89AB][0-9A-F] [89AB][0-9A-F] )'), ''), ' ', ''))) AS repaired_name
    FROM named_fields
    WHERE NOT starts_with(lower(header_name), 'unnamed')
),
base_names AS (
    SELECT *,
           coalesce(nullif(trim(regexp_replace(regexp_replace(replace(lower(
               regexp_replace(strip_accents(repaired_name), '[^\x00-\x7F]', '', 'g')), ' ', '_'),
               '[^a-z0-9_]', '', 'g'), '_+', '_', 'g'), '_'), ''), 'col_' || CAST(position AS VARCHAR)) AS base_name
    FROM kept_fields
),
column_names AS (
    SELECT *,
           CASE WHEN row_number() OVER (PARTITION BY file_id, base_name ORDER BY position) = 1 THEN base_name
                ELSE base_name || '_' || CAST(row_number() OVER (PARTITION BY file_id, base_name ORDER BY position) AS VARCHAR)
           END AS column_name
    FROM base_names
),
file_columns AS (
    SELECT c.file_id, c.dataset, c.file_name, c.encoding, c.delivered_at,
           coalesce(list(n.column_name ORDER BY n.position) FILTER (WHERE n.column_name IS NOT NULL), []) AS columns
    FROM current_files c LEFT JOIN column_names n USING (file_id)
    GROUP BY ALL
),
line_stats AS (
    SELECT file_id, count(*) AS lines, count(overflow) AS overflow_lines FROM accident_rows GROUP BY file_id
    UNION ALL
    SELECT file_id, count(*) AS lines, count(overflow) AS overflow_lines FROM survey_rows GROUP BY file_id
),
catalog AS (
    SELECT f.*, CAST(coalesce(s.lines, 0) AS BIGINT) AS lines, CAST(coalesce(s.overflow_lines, 0) AS BIGINT) AS overflow_lines,
           coalesce(s.overflow_lines, 0) = 0 AS kept
    FROM file_columns f LEFT JOIN line_stats s USING (file_id)
),
accident_scan AS (
    SELECT f.file_name AS arquivo_origem,
           CASE WHEN list_contains(f.columns, 'id') THEN r.id END AS id,
           CASE WHEN list_contains(f.columns, 'data_inversa') THEN r.data_inversa END AS data_inversa,
           CASE WHEN list_contains(f.columns, 'dia_semana') THEN r.dia_semana END AS dia_semana,
           CASE WHEN list_contains(f.columns, 'horario') THEN r.horario END AS horario,
           CASE WHEN list_contains(f.columns, 'uf') THEN r.uf END AS uf,
           CASE WHEN list_contains(f.columns, 'br') THEN r.br END AS br,
           CASE WHEN list_contains(f.columns, 'km') THEN r.km END AS km,
           CASE WHEN list_contains(f.columns, 'municipio') THEN r.municipio END AS municipio,
           CASE WHEN list_contains(f.columns, 'causa_principal') THEN r.causa_principal END AS causa_principal,
           CASE WHEN list_contains(f.columns, 'causa_acidente') THEN r.causa_acidente END AS causa_acidente,
           CASE WHEN list_contains(f.columns, 'ordem_tipo_acidente') THEN r.ordem_tipo_acidente END AS ordem_tipo_acidente,
           CASE WHEN list_contains(f.columns, 'tipo_acidente') THEN r.tipo_acidente END AS tipo_acidente,
           CASE WHEN list_contains(f.columns, 'classificacao_acidente') THEN r.classificacao_acidente END AS classificacao_acidente,
           CASE WHEN list_contains(f.columns, 'fase_dia') THEN r.fase_dia END AS fase_dia,
           CASE WHEN list_contains(f.columns, 'sentido_via') THEN r.sentido_via END AS sentido_via,
           CASE WHEN list_contains(f.columns, 'condicao_metereologica') THEN r.condicao_metereologica END AS condicao_metereologica,
           CASE WHEN list_contains(f.columns, 'tipo_pista') THEN r.tipo_pista END AS tipo_pista,
           CASE WHEN list_contains(f.columns, 'tracado_via') THEN r.tracado_via END AS tracado_via,
           CASE WHEN list_contains(f.columns, 'uso_solo') THEN r.uso_solo END AS uso_solo,
           CASE WHEN list_contains(f.columns, 'id_veiculo') THEN r.id_veiculo END AS id_veiculo,
           CASE WHEN list_contains(f.columns, 'tipo_veiculo') THEN r.tipo_veiculo END AS tipo_veiculo,
           CASE WHEN list_contains(f.columns, 'marca') THEN r.marca END AS marca,
           CASE WHEN list_contains(f.columns, 'ano_fabricacao_veiculo') THEN r.ano_fabricacao_veiculo END AS ano_fabricacao_veiculo,
           CASE WHEN list_contains(f.columns, 'estado_fisico') THEN r.estado_fisico END AS estado_fisico,
           CASE WHEN list_contains(f.columns, 'idade') THEN r.idade END AS idade,
           CASE WHEN list_contains(f.columns, 'sexo') THEN r.sexo END AS sexo,
           CASE WHEN list_contains(f.columns, 'ilesos') THEN r.ilesos END AS ilesos,
           CASE WHEN list_contains(f.columns, 'feridos_leves') THEN r.feridos_leves END AS feridos_leves,
           CASE WHEN list_contains(f.columns, 'feridos_graves') THEN r.feridos_graves END AS feridos_graves,
           CASE WHEN list_contains(f.columns, 'mortos') THEN r.mortos END AS mortos,
           CASE WHEN list_contains(f.columns, 'latitude') THEN r.latitude END AS latitude,
           CASE WHEN list_contains(f.columns, 'longitude') THEN r.longitude END AS longitude
    FROM accident_rows r JOIN catalog f USING (file_id)
    WHERE f.dataset = 'acidentes' AND f.kept
),
accident_typed AS (
    SELECT arquivo_origem,
           TRY_CAST(regexp_extract(CASE WHEN id IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE id END, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS id,
           CASE WHEN data_inversa IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE data_inversa END AS data_inversa,
           CASE WHEN dia_semana IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dia_semana END AS dia_semana,
           CASE WHEN horario IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE horario END AS horario,
           CASE WHEN uf IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE uf END AS uf,
           TRY_CAST(regexp_extract(CASE WHEN br IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE br END, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS br,
           CASE WHEN km IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE km END AS km,
           CASE WHEN municipio IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE municipio END AS municipio,
           CASE WHEN causa_principal IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE causa_principal END AS causa_principal,
           CASE WHEN causa_acidente IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE causa_acidente END AS causa_acidente,
           TRY_CAST(regexp_extract(CASE WHEN ordem_tipo_acidente IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE ordem_tipo_acidente END, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS ordem_tipo_acidente,
           CASE WHEN tipo_acidente IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE tipo_acidente END AS tipo_acidente,
           CASE WHEN classificacao_acidente IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE classificacao_acidente END AS classificacao_acidente,
           CASE WHEN fase_dia IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fase_dia END AS fase_dia,
           CASE WHEN sentido_via IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE sentido_via END AS sentido_via,
           CASE WHEN condicao_metereologica IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE condicao_metereologica END AS condicao_metereologica,
           CASE WHEN tipo_pista IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE tipo_pista END AS tipo_pista,
           CASE WHEN tracado_via IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE tracado_via END AS tracado_via,
           CASE WHEN uso_solo IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE uso_solo END AS uso_solo,
           TRY_CAST(regexp_extract(CASE WHEN id_veiculo IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE id_veiculo END, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS id_veiculo,
           CASE WHEN tipo_veiculo IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE tipo_veiculo END AS tipo_veiculo,
           CASE WHEN marca IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE marca END AS marca,
           TRY_CAST(regexp_extract(CASE WHEN ano_fabricacao_veiculo IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE ano_fabricacao_veiculo END, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS ano_fabricacao_veiculo,
           CASE WHEN estado_fisico IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE estado_fisico END AS estado_fisico,
           TRY_CAST(regexp_extract(CASE WHEN idade IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE idade END, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS idade,
           CASE WHEN sexo IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE sexo END AS sexo,
           TRY_CAST(regexp_extract(CASE WHEN ilesos IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE ilesos END, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS ilesos,
           TRY_CAST(regexp_extract(CASE WHEN feridos_leves IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE feridos_leves END, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS feridos_leves,
           TRY_CAST(regexp_extract(CASE WHEN feridos_graves IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE feridos_graves END, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS feridos_graves,
           TRY_CAST(regexp_extract(CASE WHEN mortos IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE mortos END, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS mortos,
           CASE WHEN latitude IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE latitude END AS latitude,
           CASE WHEN longitude IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE longitude END AS longitude
    FROM accident_scan
),
accident_nonblank AS (
    SELECT id, data_inversa, dia_semana, horario, uf, br, km, municipio, causa_principal, causa_acidente, ordem_tipo_acidente, tipo_acidente, classificacao_acidente, fase_dia, sentido_via, condicao_metereologica, tipo_pista, tracado_via, uso_solo, id_veiculo, tipo_veiculo, marca, ano_fabricacao_veiculo, estado_fisico, idade, sexo, ilesos, feridos_leves, feridos_graves, mortos, latitude, longitude FROM accident_typed WHERE id IS NOT NULL OR data_inversa IS NOT NULL OR dia_semana IS NOT NULL OR horario IS NOT NULL OR uf IS NOT NULL OR br IS NOT NULL OR km IS NOT NULL OR municipio IS NOT NULL OR causa_principal IS NOT NULL OR causa_acidente IS NOT NULL OR ordem_tipo_acidente IS NOT NULL OR tipo_acidente IS NOT NULL OR classificacao_acidente IS NOT NULL OR fase_dia IS NOT NULL OR sentido_via IS NOT NULL OR condicao_metereologica IS NOT NULL OR tipo_pista IS NOT NULL OR tracado_via IS NOT NULL OR uso_solo IS NOT NULL OR id_veiculo IS NOT NULL OR tipo_veiculo IS NOT NULL OR marca IS NOT NULL OR ano_fabricacao_veiculo IS NOT NULL OR estado_fisico IS NOT NULL OR idade IS NOT NULL OR sexo IS NOT NULL OR ilesos IS NOT NULL OR feridos_leves IS NOT NULL OR feridos_graves IS NOT NULL OR mortos IS NOT NULL OR latitude IS NOT NULL OR longitude IS NOT NULL
),
accident_distinct AS (
    SELECT DISTINCT id, data_inversa, dia_semana, horario, uf, br, km, municipio, causa_principal, causa_acidente, ordem_tipo_acidente, tipo_acidente, classificacao_acidente, fase_dia, sentido_via, condicao_metereologica, tipo_pista, tracado_via, uso_solo, id_veiculo, tipo_veiculo, marca, ano_fabricacao_veiculo, estado_fisico, idade, sexo, ilesos, feridos_leves, feridos_graves, mortos, latitude, longitude FROM accident_nonblank
),
prepared_accidents AS (
    SELECT id, CASE WHEN regexp_matches(regexp_replace(data_inversa, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN TRY_CAST(regexp_extract(regexp_replace(data_inversa, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(data_inversa, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(data_inversa, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(data_inversa, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN TRY_CAST(regexp_extract(regexp_replace(data_inversa, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(regexp_replace(data_inversa, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(data_inversa, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) END AS data_inversa, dia_semana, horario, uf, br, km, municipio, causa_principal, causa_acidente, ordem_tipo_acidente, tipo_acidente, classificacao_acidente, fase_dia, sentido_via, condicao_metereologica, tipo_pista, tracado_via, uso_solo, id_veiculo, tipo_veiculo, marca, ano_fabricacao_veiculo, estado_fisico, idade, sexo, ilesos, feridos_leves, feridos_graves, mortos, CASE WHEN regexp_matches(replace(regexp_replace(latitude, '\s', '', 'g'), ',', '.'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN round_even(TRY_CAST(replace(regexp_replace(latitude, '\s', '', 'g'), ',', '.') AS DOUBLE) * 100000.0, 0) / 100000.0 END AS latitude, CASE WHEN regexp_matches(replace(regexp_replace(longitude, '\s', '', 'g'), ',', '.'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN round_even(TRY_CAST(replace(regexp_replace(longitude, '\s', '', 'g'), ',', '.') AS DOUBLE) * 100000.0, 0) / 100000.0 END AS longitude FROM accident_distinct
),
survey_scan AS (
    SELECT f.file_name AS arquivo_origem,
           CASE WHEN list_contains(f.columns, 'uf') THEN r.uf END AS uf,
           CASE WHEN list_contains(f.columns, 'rodovia') THEN r.rodovia END AS rodovia,
           CASE WHEN list_contains(f.columns, 'km_inicial') THEN r.km_inicial END AS km_inicial,
           CASE WHEN list_contains(f.columns, 'km_final') THEN r.km_final END AS km_final,
           CASE WHEN list_contains(f.columns, 'extensao_km') THEN r.extensao_km END AS extensao_km,
           CASE WHEN list_contains(f.columns, 'data') THEN r.data END AS data,
           CASE WHEN list_contains(f.columns, 'latitude') THEN r.latitude END AS latitude,
           CASE WHEN list_contains(f.columns, 'longitude') THEN r.longitude END AS longitude,
           CASE WHEN list_contains(f.columns, 'icmnp') THEN r.icmnp END AS icmnp,
           CASE WHEN list_contains(f.columns, 'observacao') THEN r.observacao END AS observacao,
           CASE WHEN list_contains(f.columns, 'icc') THEN r.icc END AS icc,
           CASE WHEN list_contains(f.columns, 'icp') THEN r.icp END AS icp,
           CASE WHEN list_contains(f.columns, 'icm') THEN r.icm END AS icm
    FROM survey_rows r JOIN catalog f USING (file_id)
    WHERE f.dataset = 'levantamentos' AND f.kept
),
survey_typed AS (
    SELECT arquivo_origem,
           CASE WHEN uf IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE uf END AS uf,
           CASE WHEN rodovia IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE rodovia END AS rodovia,
           CASE WHEN km_inicial IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE km_inicial END AS km_inicial,
           CASE WHEN km_final IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE km_final END AS km_final,
           CASE WHEN extensao_km IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE extensao_km END AS extensao_km,
           CASE WHEN data IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE data END AS data,
           CASE WHEN latitude IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE latitude END AS latitude,
           CASE WHEN longitude IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE longitude END AS longitude,
           CASE WHEN icmnp IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE icmnp END AS icmnp,
           CASE WHEN observacao IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE observacao END AS observacao,
           CASE WHEN icc IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE icc END AS icc,
           CASE WHEN icp IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE icp END AS icp,
           CASE WHEN icm IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE icm END AS icm
    FROM survey_scan
),
survey_nonblank AS (
    SELECT * FROM survey_typed WHERE uf IS NOT NULL OR rodovia IS NOT NULL OR km_inicial IS NOT NULL OR km_final IS NOT NULL OR extensao_km IS NOT NULL OR data IS NOT NULL OR latitude IS NOT NULL OR longitude IS NOT NULL OR icmnp IS NOT NULL OR observacao IS NOT NULL OR icc IS NOT NULL OR icp IS NOT NULL OR icm IS NOT NULL
),
survey_distinct AS (
    SELECT DISTINCT uf, rodovia, km_inicial, km_final, extensao_km, data, latitude, longitude, icmnp, arquivo_origem, observacao, icc, icp, icm FROM survey_nonblank
),
prepared_surveys AS (
    SELECT uf, rodovia, km_inicial, km_final, extensao_km, CASE WHEN regexp_matches(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN TRY_CAST(regexp_extract(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN TRY_CAST(regexp_extract(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(data, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) END AS data, CASE WHEN regexp_matches(replace(regexp_replace(latitude, '\s', '', 'g'), ',', '.'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN round_even(TRY_CAST(replace(regexp_replace(latitude, '\s', '', 'g'), ',', '.') AS DOUBLE) * 100000.0, 0) / 100000.0 END AS latitude, CASE WHEN regexp_matches(replace(regexp_replace(longitude, '\s', '', 'g'), ',', '.'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN round_even(TRY_CAST(replace(regexp_replace(longitude, '\s', '', 'g'), ',', '.') AS DOUBLE) * 100000.0, 0) / 100000.0 END AS longitude, icmnp, arquivo_origem, observacao, icc, icp, icm FROM survey_distinct
)
