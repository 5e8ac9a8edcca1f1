-- option_totals
SELECT dept_code, plu, colour, sales_units, sales_value, in_stock_weeks FROM totals
