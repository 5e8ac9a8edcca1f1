-- tv_promo_options
SELECT dept_code, plu, colour, units FROM tv
