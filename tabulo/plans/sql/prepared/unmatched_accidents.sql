SELECT a.* FROM prepared_accidents a WHERE NOT EXISTS (SELECT 1 FROM prepared_surveys s WHERE a.latitude IS NOT DISTINCT FROM s.latitude AND a.longitude IS NOT DISTINCT FROM s.longitude AND a.data_inversa IS NOT DISTINCT FROM s.data)
