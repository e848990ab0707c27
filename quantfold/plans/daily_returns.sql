SELECT ticker, date, close, ret FROM returns
