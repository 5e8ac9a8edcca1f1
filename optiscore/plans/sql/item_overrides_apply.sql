-- item_overrides_apply
SELECT m.dept_code, m.option,
       CASE WHEN e.ex = 1 THEN 1 ELSE m.exclusion_code END AS exclusion_code,
       CASE WHEN e.mu = 0 THEN 0 ELSE m.multi END AS multi
FROM metrics m LEFT JOIN (SELECT dept_code, option, max(item_exclusion) AS ex, min(multi_overwrite) AS mu
                          FROM item_overrides GROUP BY dept_code, option) e
  ON e.dept_code = m.dept_code AND e.option = m.option
