-- promo_weeks
SELECT dept_code, plu, colour, store_company, promo_code, pcal_week_key, units FROM promo
