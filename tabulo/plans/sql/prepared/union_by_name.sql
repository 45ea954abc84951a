SELECT 'acidentes' AS dataset, arquivo_origem, * EXCLUDE (arquivo_origem) FROM accident_scan
UNION ALL BY NAME
SELECT 'levantamentos' AS dataset, * FROM survey_scan
