-- tv_promo_flag
SELECT dept_code, plu, colour, tv_promo FROM metrics
