-- weekly_inventory
SELECT w.dept_code, w.plu, w.colour, w.store_number, m.pl_year, m.pl_week, w.sales_units,
       w.sales_value, w.sales_margin, w.stock_units, w.stock_value
FROM wi w JOIN weekmap m ON m.pcal_week_key = w.pcal_week_key
