-- avg_sell_through
SELECT dept_code, plu, colour, avg_sell_through FROM metrics
