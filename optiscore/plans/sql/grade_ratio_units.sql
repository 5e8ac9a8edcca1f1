-- grade_ratio_units
SELECT dept_code, grade, unit_ratio AS ratio FROM ratios
