SELECT a.id, a.data_inversa, a.dia_semana, a.horario, a.uf, a.br, a.km, a.municipio, a.causa_principal, a.causa_acidente, a.ordem_tipo_acidente, a.tipo_acidente, a.classificacao_acidente, a.fase_dia, a.sentido_via, a.condicao_metereologica, a.tipo_pista, a.tracado_via, a.uso_solo, a.id_veiculo, a.tipo_veiculo, a.marca, a.ano_fabricacao_veiculo, a.estado_fisico, a.idade, a.sexo, a.ilesos, a.feridos_leves, a.feridos_graves, a.mortos, a.latitude, a.longitude, s.uf AS uf_dnit, s.rodovia, s.km_inicial, s.km_final, s.extensao_km, s.data, s.icmnp, s.arquivo_origem, s.observacao, s.icc, s.icp, s.icm
FROM prepared_accidents a LEFT JOIN prepared_surveys s ON a.latitude IS NOT DISTINCT FROM s.latitude AND a.longitude IS NOT DISTINCT FROM s.longitude AND a.data_inversa IS NOT DISTINCT FROM s.data
