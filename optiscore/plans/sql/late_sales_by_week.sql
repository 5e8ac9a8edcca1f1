-- late_sales_by_week
SELECT pcal_week_key, count(*) AS lines, count(*) FILTER (WHERE late) AS late_lines,
       sum(units) AS units, sum(CASE WHEN late THEN units ELSE 0 END) AS late_units,
       sum(net_value) AS net_value, sum(CASE WHEN late THEN net_value ELSE 0 END) AS late_net_value,
       count(*) FILTER (WHERE late) / count(*) AS late_line_share
FROM (
  SELECT DISTINCT t.line_id, d.pcal_week_key, t.units, t.net_value,
         t.loaded_at >= CAST(e.week_end + INTERVAL 1 DAY AS TIMESTAMPTZ) AS late
  FROM till_sales t
  JOIN daymap d ON t.sale_date = d.cal_date
  JOIN (SELECT pcal_week_key, max(cal_date) AS week_end FROM pdays GROUP BY pcal_week_key) e
    ON e.pcal_week_key = d.pcal_week_key
) GROUP BY pcal_week_key
