-- weekly_sales_stream
SELECT l.sku, l.store_number, d.pcal_week_key, sum(coalesce(l.units, 0)) AS units,
       sum(coalesce(l.retail_value, 0)) AS retail_value, sum(coalesce(l.net_value, 0)) AS net_value,
       sum(coalesce(l.margin_value, 0)) AS margin_value, count(*) AS lines
FROM (SELECT DISTINCT * FROM till_sales) l
JOIN (SELECT DISTINCT cal_date, pcal_week_key FROM calendar_days) d ON d.cal_date = l.sale_date
GROUP BY l.sku, l.store_number, d.pcal_week_key
