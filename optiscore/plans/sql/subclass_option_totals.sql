-- subclass_option_totals
SELECT dept_code, plu, colour, subclass_code, sum(sv) AS sales_value, sum(su) AS sales_units,
       sum(md) AS markdown_value, sum(sm) AS sales_margin
FROM (
  SELECT k.dept_code, k.plu, k.colour, k.subclass_code, coalesce(l.retail_value, 0) AS sv,
         l.units AS su, NULL AS md, coalesce(l.margin_value, 0) AS sm
  FROM lines l JOIN skus k ON k.sku = l.sku
  UNION ALL
  SELECT k.dept_code, k.plu, k.colour, k.subclass_code, NULL, NULL, coalesce(c.markdown_value, 0), NULL
  FROM price_changes c JOIN skus k ON k.sku = c.sku, bounds b
  WHERE c.effective_date BETWEEN b.first_date AND b.last_date
) GROUP BY dept_code, plu, colour, subclass_code
