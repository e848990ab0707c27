SELECT ticker, idx, date, split FROM sequence_rows
