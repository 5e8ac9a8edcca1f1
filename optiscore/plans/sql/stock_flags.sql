-- stock_flags
SELECT dept_code, plu, colour, store_number, pcal_week_key, in_stock, any_stock FROM fact
