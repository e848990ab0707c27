SELECT * FROM clean_bars
