-- period_measures
SELECT dept_code, plu, colour, store_weeks, units_in_period, value_in_period, promo_store_weeks,
       promo_units_in_period, promo_value_in_period, regular_store_weeks,
       regular_units_in_period, regular_value_in_period FROM measures
