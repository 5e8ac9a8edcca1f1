-- store_grade_by_value
SELECT dept_code, store_number, store_company, store_grade FROM grades_v
