SELECT * FROM accident_typed
