-- sell_through
SELECT dept_code, plu, colour, sell_through_in_period, sell_through_total FROM metrics
