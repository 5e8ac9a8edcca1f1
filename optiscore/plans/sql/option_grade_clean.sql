-- option_grade_clean
SELECT dept_code, plu, colour, option_grade FROM og
