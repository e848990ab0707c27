SELECT e.ticker, e.experiment, EXISTS (SELECT 1 FROM runs r WHERE r.experiment = e.experiment) AS "exists"
FROM experiments e
