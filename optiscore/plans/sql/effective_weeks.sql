-- effective_weeks
SELECT dept_code, plu, colour, effective_weeks FROM wstats
