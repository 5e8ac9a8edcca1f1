-- selling_window
SELECT dept_code, plu, colour, week_start, week_end FROM win
