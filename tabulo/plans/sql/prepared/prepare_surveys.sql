SELECT * FROM prepared_surveys
