-- unit_price
SELECT dept_code, plu, colour, store_number, pcal_week_key, unit_price, price_sign FROM priced
