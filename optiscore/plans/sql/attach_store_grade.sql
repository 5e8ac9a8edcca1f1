-- attach_store_grade
SELECT w.dept_code, w.plu, w.colour, w.store_number, m.pl_year, m.pl_week,
       coalesce(g.store_grade, 0) AS store_grade, g.store_company
FROM wi w JOIN weekmap m ON m.pcal_week_key = w.pcal_week_key
LEFT JOIN grades_v g ON g.dept_code = w.dept_code AND g.store_number = w.store_number
