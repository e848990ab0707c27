SELECT ticker, name FROM symbols
