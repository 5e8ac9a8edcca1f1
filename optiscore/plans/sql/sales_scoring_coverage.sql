-- sales_scoring_coverage
SELECT dept_code, fate, count(*) AS lines, sum(coalesce(units, 0)) AS units,
       sum(coalesce(retail_value, 0)) AS retail_value, sum(coalesce(net_value, 0)) AS net_value
FROM (
  SELECT k.dept_code, t.units, t.retail_value, t.net_value,
         CASE WHEN k.sku IS NULL THEN 'unknown_sku'
              WHEN d.cal_date IS NULL THEN 'outside_period'
              WHEN t.store_number NOT IN (SELECT store_number FROM comparable) THEN 'store_not_comparable'
              WHEN k.sku NOT IN (SELECT sku FROM qual_sku) THEN 'below_min_units'
              WHEN w.plu IS NULL THEN 'inactive_row'
              ELSE 'scored' END AS fate
  FROM (SELECT DISTINCT line_id, sku, store_number, sale_date, units, retail_value, net_value FROM till_sales) t
  LEFT JOIN skus k ON k.sku = t.sku
  LEFT JOIN daymap d ON d.cal_date = t.sale_date
  LEFT JOIN wi w ON w.dept_code = k.dept_code AND w.plu = k.plu AND w.colour IS NOT DISTINCT FROM k.colour
    AND w.store_number = t.store_number AND w.pcal_week_key = d.pcal_week_key
) GROUP BY dept_code, fate
