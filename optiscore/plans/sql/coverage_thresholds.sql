-- coverage_thresholds
SELECT dept_code, plu, colour, option_grade, launch_min, week_min_stores FROM cov
