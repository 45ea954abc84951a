SELECT a.id, a.data_inversa, a.latitude, a.longitude
FROM prepared_accidents a LEFT JOIN prepared_surveys s ON a.latitude IS NOT DISTINCT FROM s.latitude AND a.longitude IS NOT DISTINCT FROM s.longitude AND a.data_inversa IS NOT DISTINCT FROM s.data
ORDER BY a.id ASC NULLS FIRST, a.data_inversa ASC NULLS FIRST, a.latitude ASC NULLS FIRST, a.longitude ASC NULLS FIRST
LIMIT 5
