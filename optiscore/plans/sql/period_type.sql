-- period_type
SELECT dept_code, plu, colour, store_number, pcal_week_key, period_type FROM fact
