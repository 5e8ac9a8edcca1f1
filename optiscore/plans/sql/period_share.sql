-- period_share
SELECT dept_code, plu, colour, pct_total_sales_value AS pct_value, pct_total_sales_units AS pct_units FROM metrics
