SELECT ticker, date, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       CAST(month(date) AS INTEGER) AS month, dayname(date) AS day_name
FROM clean_bars
