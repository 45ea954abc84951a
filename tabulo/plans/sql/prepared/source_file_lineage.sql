SELECT * FROM survey_scan
