-- closing_stock
SELECT dept_code, plu, colour, closing_stock_units FROM totals
