SELECT * FROM accident_nonblank
