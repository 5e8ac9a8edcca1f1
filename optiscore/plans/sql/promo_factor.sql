-- promo_factor
SELECT dept_code, promo_factor FROM factor
