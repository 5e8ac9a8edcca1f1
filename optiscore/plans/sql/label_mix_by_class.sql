-- label_mix_by_class
SELECT dept_code, class_name, label, count(*) AS options,
       count(CASE WHEN exclusion_code <> 0 THEN 1 END) AS excluded, sum(sales_value) AS sales_value
FROM labelled GROUP BY dept_code, class_name, label
