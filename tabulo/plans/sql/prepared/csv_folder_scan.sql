SELECT * FROM accident_scan
