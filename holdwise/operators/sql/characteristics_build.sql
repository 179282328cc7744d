SELECT * FROM screen_institutions
