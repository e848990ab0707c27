SELECT ticker, date, rsi FROM rsi
