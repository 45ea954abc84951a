SELECT * FROM prepared_accidents
