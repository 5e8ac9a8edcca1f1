-- store_grade_by_count
SELECT dept_code, store_number, store_company, store_grade FROM grades_c
