-- markdown_response
SELECT dept_code, plu, colour, count(*) AS cuts, sum(markdown_value) AS markdown_value,
       sum(units_before) AS units_before, sum(units_after) AS units_after,
       sum(net_before) AS net_before, sum(net_after) AS net_after,
       CASE WHEN sum(units_before) > 0 THEN sum(units_after) / sum(units_before) END AS uplift
FROM (
  SELECT k.dept_code, k.plu, k.colour, c.change_id, coalesce(any_value(c.markdown_value), 0) AS markdown_value,
         coalesce(sum(l.units) FILTER (WHERE l.sale_date < c.effective_date), 0) AS units_before,
         coalesce(sum(l.units) FILTER (WHERE l.sale_date >= c.effective_date), 0) AS units_after,
         coalesce(sum(l.net_value) FILTER (WHERE l.sale_date < c.effective_date), 0) AS net_before,
         coalesce(sum(l.net_value) FILTER (WHERE l.sale_date >= c.effective_date), 0) AS net_after
  FROM price_changes c JOIN skus k ON k.sku = c.sku CROSS JOIN bounds b
  LEFT JOIN lines l ON l.sku = c.sku AND l.store_number = c.store_number
    AND l.sale_date BETWEEN c.effective_date - 28 AND c.effective_date + 27
  WHERE c.change_type = 'HO' AND c.new_price < c.old_price
    AND c.effective_date - 28 >= b.first_date AND c.effective_date + 27 <= b.last_date
  GROUP BY k.dept_code, k.plu, k.colour, c.change_id
) GROUP BY dept_code, plu, colour
