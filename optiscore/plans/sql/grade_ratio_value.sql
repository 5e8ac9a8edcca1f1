-- grade_ratio_value
SELECT dept_code, grade, value_ratio AS ratio FROM ratios
