-- gated_weekly_sales
SELECT dept_code, plu, colour, pcal_week_key, period_type, effective, units, value, store_weeks FROM gated
