-- promo_span
SELECT dept_code, plu, colour,
  coalesce(min(CASE WHEN period_type = 'Promo' THEN pcal_week_key END), 0) AS promo_start,
  coalesce(max(CASE WHEN period_type = 'Promo' THEN pcal_week_key END), 0) AS promo_end
FROM fact GROUP BY dept_code, plu, colour
