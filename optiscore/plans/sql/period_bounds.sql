-- period_bounds
SELECT first_date, last_date, week_min, week_max FROM bounds
