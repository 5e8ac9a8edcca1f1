-- Shared CTEs: the whole scoring run in DuckDB, computed directly on the
-- store-level weekly fact.  Default run parameters: weeks 1001-1078,
-- min_units 100, value grading with g3 0.4 and g2 0.7, min_store_stock 10,
-- launch share 0.6, week share 0.35, E/W/S windows 6/10/13 weeks,
-- benchmark_units 1000.
pdays AS (
  SELECT * FROM calendar_days WHERE pcal_week_key BETWEEN 1001 AND 1078
),
daymap AS (SELECT DISTINCT cal_date, pcal_week_key FROM pdays),
weekmap AS (SELECT DISTINCT pl_year, pl_week, pcal_week_key FROM pdays),
bounds AS (
  SELECT min(cal_date) AS first_date, max(cal_date) AS last_date,
         min(pcal_week_key) AS week_min, max(pcal_week_key) AS week_max
  FROM pdays
),
skus AS (SELECT DISTINCT * FROM product_skus),
lines AS (
  SELECT t.*, d.pcal_week_key
  FROM (SELECT DISTINCT * FROM till_sales) t JOIN daymap d ON t.sale_date = d.cal_date
),
comparable AS (
  SELECT s.store_number FROM store_master s, bounds b
  WHERE s.opening_date <= b.first_date
    AND (s.closure_date >= b.last_date OR s.closure_date = DATE '1900-01-01')
    AND s.store_number IN (SELECT store_number FROM lines GROUP BY store_number
                           HAVING sum(coalesce(retail_value, 0)) > 0)
),
qual AS (
  SELECT k.dept_code, k.plu, k.colour, sum(l.units) AS units
  FROM lines l JOIN skus k ON k.sku = l.sku
  GROUP BY k.dept_code, k.plu, k.colour HAVING sum(l.units) > 100
),
qual_sku AS (
  SELECT k.* FROM skus k
  WHERE EXISTS (SELECT 1 FROM qual q WHERE q.dept_code = k.dept_code AND q.plu = k.plu
                AND q.colour IS NOT DISTINCT FROM k.colour)
),
sales_w AS (
  SELECT sku, store_number, pcal_week_key, sum(units) AS u,
         sum(coalesce(retail_value, 0)) AS v, sum(coalesce(margin_value, 0)) AS m
  FROM lines GROUP BY sku, store_number, pcal_week_key
),
stock_w AS (
  SELECT sku, store_number, pcal_week_key, stock_units AS su, stock_value AS sv FROM (
    SELECT s.*, d.pcal_week_key,
           row_number() OVER (PARTITION BY s.sku, s.store_number, d.pcal_week_key
                              ORDER BY s.snapshot_ts DESC) AS rn
    FROM (SELECT DISTINCT * FROM stock_snapshots) s JOIN daymap d ON s.snapshot_date = d.cal_date
  ) WHERE rn = 1
),
fact_sku AS (
  SELECT coalesce(a.sku, b.sku) AS sku, coalesce(a.store_number, b.store_number) AS store_number,
         coalesce(a.pcal_week_key, b.pcal_week_key) AS pcal_week_key, a.u, a.v, a.m, b.su, b.sv
  FROM sales_w a FULL JOIN stock_w b
    ON a.sku = b.sku AND a.store_number = b.store_number AND a.pcal_week_key = b.pcal_week_key
),
wi AS (
  SELECT k.dept_code, k.plu, k.colour, f.store_number, f.pcal_week_key,
         sum(f.u) AS sales_units, sum(f.v) AS sales_value, sum(f.m) AS sales_margin,
         sum(f.su) AS stock_units,
         CASE WHEN count(f.su) > 0 THEN sum(coalesce(f.sv, 0)) END AS stock_value
  FROM fact_sku f JOIN qual_sku k ON k.sku = f.sku
  WHERE f.store_number IN (SELECT store_number FROM comparable)
  GROUP BY k.dept_code, k.plu, k.colour, f.store_number, f.pcal_week_key
  HAVING coalesce(sum(f.u), 0) + coalesce(sum(f.v), 0) + coalesce(sum(f.m), 0)
         + coalesce(sum(f.su), 0)
         + coalesce(CASE WHEN count(f.su) > 0 THEN sum(coalesce(f.sv, 0)) END, 0) > 0
),
sds AS (
  SELECT k.dept_code, l.store_number, s.store_company,
         sum(coalesce(l.retail_value, 0)) AS dept_sales_value
  FROM lines l JOIN skus k ON k.sku = l.sku JOIN store_master s ON s.store_number = l.store_number
  WHERE l.store_number IN (SELECT store_number FROM comparable)
  GROUP BY k.dept_code, l.store_number, s.store_company
),
grades_v AS (
  SELECT dept_code, store_number, store_company,
    CASE WHEN tot = 0 THEN 1
         WHEN run::DOUBLE / tot::DOUBLE < 0.4 THEN 3
         WHEN run::DOUBLE / tot::DOUBLE < 0.7 THEN 2 ELSE 1 END AS store_grade
  FROM (
    SELECT *, sum(dept_sales_value) OVER (PARTITION BY dept_code) AS tot,
           sum(dept_sales_value) OVER (PARTITION BY dept_code
             ORDER BY dept_sales_value DESC, store_number
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM sds)
),
grades_c AS (
  SELECT dept_code, store_number, store_company,
    CASE WHEN rk::DOUBLE / n < 0.4 THEN 3 WHEN rk::DOUBLE / n < 0.7 THEN 2 ELSE 1 END AS store_grade
  FROM (
    SELECT *, row_number() OVER (PARTITION BY dept_code
                                 ORDER BY dept_sales_value DESC, store_number) AS rk,
           count(*) OVER (PARTITION BY dept_code) AS n
    FROM sds)
),
master AS (
  SELECT k.dept_code, k.plu, k.colour, k.sku_name, k.store_grade, k.subclass_code,
         k.class_name, k.price_group, k.style_type, k.initial_retail_price,
         k.merch_season_type, k.merch_group, k.merch_type, k.merch_to_season,
         sum(coalesce(l.margin_value, 0))::DOUBLE / nullif(sum(l.net_value), 0)::DOUBLE AS sales_margin,
         sum(coalesce(l.retail_value, 0))::DOUBLE / nullif(sum(l.net_value), 0)::DOUBLE AS vat
  FROM lines l JOIN qual_sku k ON k.sku = l.sku
  GROUP BY ALL
),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY dept_code, plu, colour
      ORDER BY initial_retail_price DESC, sku_name ASC NULLS LAST, store_grade ASC NULLS LAST,
               subclass_code ASC NULLS LAST, class_name ASC NULLS LAST,
               price_group ASC NULLS LAST, style_type ASC NULLS LAST,
               merch_season_type ASC NULLS LAST, merch_group ASC NULLS LAST,
               merch_type ASC NULLS LAST, merch_to_season ASC NULLS LAST) AS rn
    FROM master) WHERE rn = 1
),
og AS (
  SELECT dept_code, plu, colour,
         CASE WHEN store_grade IN ('1', '2', '3') THEN CAST(store_grade AS INTEGER) ELSE 0 END
           AS option_grade
  FROM dedup
),
avail_wide AS (
  SELECT DISTINCT a.* FROM availability_flags a
  WHERE EXISTS (SELECT 1 FROM qual q WHERE q.plu = a.plu AND q.colour IS NOT DISTINCT FROM a.colour)
),
avail_long AS (
  SELECT plu, colour, upper(substr(flag_column, 5, 3)) AS store_company,
         max(CASE WHEN flag_text = 'No' THEN 0 ELSE 1 END) AS available
  FROM (SELECT plu, colour,
               unnest(['sku_alb_available', 'sku_brv_available', 'sku_cad_available', 'sku_dun_available', 'sku_esk_available', 'sku_fen_available', 'sku_gar_available', 'sku_hol_available', 'sku_isl_available', 'sku_juv_available', 'sku_kes_available', 'sku_lor_available', 'sku_mor_available', 'sku_nev_available', 'sku_osk_available', 'sku_pal_available']) AS flag_column,
               unnest([sku_alb_available, sku_brv_available, sku_cad_available, sku_dun_available, sku_esk_available, sku_fen_available, sku_gar_available, sku_hol_available, sku_isl_available, sku_juv_available, sku_kes_available, sku_lor_available, sku_mor_available, sku_nev_available, sku_osk_available, sku_pal_available]) AS flag_text
        FROM avail_wide)
  GROUP BY ALL
),
per_company AS (
  SELECT dept_code, store_company, count(*) AS n FROM grades_v GROUP BY ALL
),
expected AS (
  SELECT o.dept_code, o.plu, o.colour, o.option_grade,
    (SELECT sum(pc.n * CASE o.option_grade WHEN 2 THEN 0.7::DOUBLE WHEN 3 THEN 0.4::DOUBLE
                                           ELSE 1.0::DOUBLE END)
     FROM avail_long al JOIN per_company pc ON pc.store_company = al.store_company
     WHERE pc.dept_code = o.dept_code AND al.available = 1 AND al.plu = o.plu
       AND al.colour IS NOT DISTINCT FROM o.colour)::DOUBLE AS expected_stores
  FROM og o
),
cov AS (
  SELECT dept_code, plu, colour, option_grade,
         round_even(expected_stores::DECIMAL(18,6) * 0.6::DECIMAL(3,2), 2)::DOUBLE AS launch_min,
         round_even(expected_stores::DECIMAL(18,6) * 0.35::DECIMAL(3,2), 2)::DOUBLE AS week_min_stores
  FROM expected
),
promo AS (
  SELECT k.dept_code, k.plu, k.colour, s.store_company, l.promo_code, l.pcal_week_key,
         sum(l.units) AS units
  FROM lines l JOIN promo_codes p ON p.promo_code = l.promo_code AND p.promo_type IN ('HSP', 'P', 'PW')
       JOIN qual_sku k ON k.sku = l.sku
       LEFT JOIN store_master s ON s.store_number = l.store_number
  GROUP BY ALL
),
tv AS (
  SELECT k.dept_code, k.plu, k.colour, sum(l.units) AS units
  FROM lines l JOIN promo_codes p ON p.promo_code = l.promo_code AND p.promo_type = 'TV'
       JOIN qual_sku k ON k.sku = l.sku
  GROUP BY ALL
),
hd_md AS (
  SELECT k.dept_code, k.plu, k.colour, sum(coalesce(c.markdown_value, 0)) AS markdown_value
  FROM price_changes c JOIN qual_sku k ON k.sku = c.sku, bounds b
  WHERE c.change_type = 'HO' AND c.effective_date BETWEEN b.first_date AND b.last_date
  GROUP BY ALL
),
keyed AS (
  SELECT w.dept_code, w.plu, w.colour, w.store_number, w.pcal_week_key,
         coalesce(g.store_grade, 0) AS store_grade, g.store_company,
         w.sales_units, w.sales_value, w.stock_units, w.stock_value
  FROM wi w LEFT JOIN grades_v g ON g.dept_code = w.dept_code AND g.store_number = w.store_number
),
priced AS (
  SELECT *,
    CASE WHEN stock_ok THEN stock_value::DOUBLE / nullif(stock_units, 0)::DOUBLE
         ELSE sales_value::DOUBLE / nullif(sales_units, 0)::DOUBLE END AS unit_price,
    CASE WHEN stock_ok AND stock_units = 0 THEN CAST(sign(stock_value) AS INTEGER) ELSE 0 END AS price_sign
  FROM (SELECT *, (stock_units IS NOT NULL AND stock_value IS NOT NULL
                   AND NOT (stock_units = 0 AND stock_value = 0)) AS stock_ok FROM keyed)
),
fact AS (
  SELECT p.dept_code, p.plu, p.colour, p.store_number, p.pcal_week_key, p.store_grade,
         p.store_company, p.sales_units, p.sales_value, p.stock_units, p.stock_value,
         p.unit_price, p.price_sign,
    CASE WHEN EXISTS (SELECT 1 FROM promo x WHERE x.dept_code = p.dept_code AND x.plu = p.plu
                      AND x.colour IS NOT DISTINCT FROM p.colour
                      AND x.store_company = p.store_company AND x.pcal_week_key = p.pcal_week_key)
           THEN 'Promo'
         WHEN d.initial_retail_price IS NOT NULL
              AND (p.unit_price >= 0.85::DOUBLE * d.initial_retail_price::DOUBLE
                   OR (p.unit_price IS NULL AND p.price_sign = 1)) THEN 'Regular'
         ELSE 'Markdown' END AS period_type,
    CASE WHEN coalesce(p.sales_units, 0) > 0 OR coalesce(p.stock_units, 0) > 10 THEN 1 ELSE 0 END AS in_stock,
    CASE WHEN coalesce(p.sales_units, 0) > 0 OR coalesce(p.stock_units, 0) > 0 THEN 1 ELSE 0 END AS any_stock,
    c.option_grade, c.launch_min, c.week_min_stores,
    coalesce(p.store_grade >= c.option_grade, false) AS elig
  FROM priced p
  LEFT JOIN dedup d ON d.dept_code = p.dept_code AND d.plu = p.plu AND d.colour IS NOT DISTINCT FROM p.colour
  LEFT JOIN cov c ON c.dept_code = p.dept_code AND c.plu = p.plu AND c.colour IS NOT DISTINCT FROM p.colour
),
weeks AS (
  SELECT dept_code, plu, colour, pcal_week_key,
    sum(CASE WHEN elig AND period_type <> 'Markdown' THEN in_stock ELSE 0 END) AS s_launch,
    sum(CASE WHEN elig AND period_type <> 'Markdown' THEN any_stock ELSE 0 END) AS s_any,
    sum(CASE WHEN elig THEN in_stock ELSE 0 END) AS st_in,
    sum(CASE WHEN elig THEN coalesce(sales_units, 0) ELSE 0 END) AS st_u,
    sum(CASE WHEN elig THEN coalesce(stock_units, 0) ELSE 0 END) AS st_s,
    any_value(launch_min) AS launch_min, any_value(week_min_stores) AS wms,
    any_value(option_grade) AS option_grade
  FROM fact GROUP BY dept_code, plu, colour, pcal_week_key
),
launch AS (
  SELECT dept_code, plu, colour,
         min(CASE WHEN s_launch >= launch_min THEN pcal_week_key END) AS launch_week,
         min(CASE WHEN st_in >= launch_min THEN pcal_week_key END) AS st_launch
  FROM weeks GROUP BY dept_code, plu, colour
),
win0 AS (
  SELECT l.*, b.week_min, b.week_max, d.merch_group,
    CASE WHEN d.merch_group = 'Y' AND d.merch_season_type = 'A' THEN b.week_min
         WHEN l.launch_week IN (0, 1) THEN l.launch_week ELSE l.launch_week + 1 END AS s0,
    CASE WHEN d.merch_group = 'Y' AND d.merch_season_type = 'A' THEN b.week_min
         WHEN l.st_launch IN (0, 1) THEN l.st_launch ELSE l.st_launch + 1 END AS t0
  FROM launch l CROSS JOIN bounds b
  LEFT JOIN dedup d ON d.dept_code = l.dept_code AND d.plu = l.plu AND d.colour IS NOT DISTINCT FROM l.colour
),
win AS (
  SELECT dept_code, plu, colour, launch_week,
    CASE WHEN s0 IS NOT NULL AND s0 <= week_max THEN s0 ELSE 0 END AS week_start,
    CASE WHEN s0 IS NOT NULL AND s0 <= week_max THEN least(
      CASE merch_group WHEN 'Y' THEN week_max WHEN 'E' THEN s0 + 5 WHEN 'W' THEN s0 + 9
           ELSE s0 + 12 END, week_max) ELSE 0 END AS week_end,
    CASE WHEN t0 IS NOT NULL AND t0 <= week_max THEN t0 ELSE 0 END AS st_start,
    CASE WHEN t0 IS NOT NULL AND t0 <= week_max THEN least(
      CASE merch_group WHEN 'Y' THEN week_max WHEN 'E' THEN t0 + 5 WHEN 'W' THEN t0 + 9
           ELSE t0 + 12 END, week_max) ELSE 0 END AS st_end
  FROM win0
),
wstats AS (
  SELECT w.dept_code, w.plu, w.colour,
    CAST(count(CASE WHEN w.pcal_week_key BETWEEN n.week_start AND n.week_end
                     AND w.s_any >= w.wms THEN 1 END) AS INTEGER) AS effective_weeks,
    CASE WHEN any_value(w.option_grade) >= 1 THEN
      avg(CASE WHEN w.pcal_week_key BETWEEN n.st_start AND n.st_end AND w.st_in >= w.wms
                AND w.st_u::DOUBLE / nullif(w.st_s + w.st_u, 0) > 0
               THEN w.st_u::DOUBLE / nullif(w.st_s + w.st_u, 0) END) END AS avg_sell_through
  FROM weeks w JOIN win n ON n.dept_code = w.dept_code AND n.plu = w.plu
                          AND n.colour IS NOT DISTINCT FROM w.colour
  GROUP BY w.dept_code, w.plu, w.colour
),
gated0 AS (
  SELECT dept_code, plu, colour, pcal_week_key, period_type,
    coalesce(sum(CASE WHEN elig THEN in_stock ELSE 0 END) >= any_value(week_min_stores), false) AS eff,
    sum(coalesce(sales_units, 0)) AS u, sum(coalesce(sales_value, 0)) AS v, sum(any_stock) AS sw,
    sum(CASE WHEN elig THEN coalesce(sales_units, 0) ELSE 0 END) AS eu,
    sum(CASE WHEN elig THEN coalesce(sales_value, 0) ELSE 0 END) AS ev,
    sum(CASE WHEN elig THEN any_stock ELSE 0 END) AS esw
  FROM fact WHERE period_type <> 'Markdown'
  GROUP BY dept_code, plu, colour, pcal_week_key, period_type
  HAVING sum(CASE WHEN elig THEN 1 ELSE 0 END) > 0
),
gated AS (
  SELECT dept_code, plu, colour, pcal_week_key, period_type,
    CASE WHEN eff THEN 1 ELSE 0 END AS effective,
    CASE WHEN eff THEN u ELSE 0 END AS units, CASE WHEN eff THEN v ELSE 0 END AS value,
    CASE WHEN eff THEN sw ELSE 0 END AS store_weeks, CASE WHEN eff THEN eu ELSE 0 END AS eu,
    CASE WHEN eff THEN ev ELSE 0 END AS ev, CASE WHEN eff THEN esw ELSE 0 END AS esw
  FROM gated0
),
totals AS (
  SELECT f.dept_code, f.plu, f.colour,
    sum(coalesce(f.sales_units, 0)) AS sales_units, sum(coalesce(f.sales_value, 0)) AS sales_value,
    sum(f.in_stock) AS in_stock_weeks,
    sum(CASE WHEN f.pcal_week_key = b.week_max THEN coalesce(f.stock_units, 0) ELSE 0 END)
      AS closing_stock_units,
    coalesce(min(CASE WHEN f.period_type = 'Promo' THEN f.pcal_week_key END), 0) AS promo_start,
    coalesce(max(CASE WHEN f.period_type = 'Promo' THEN f.pcal_week_key END), 0) AS promo_end
  FROM fact f, bounds b
  WHERE EXISTS (SELECT 1 FROM dedup d WHERE d.dept_code = f.dept_code AND d.plu = f.plu
                AND d.colour IS NOT DISTINCT FROM f.colour)
  GROUP BY f.dept_code, f.plu, f.colour
),
measures AS (
  SELECT t.dept_code, t.plu, t.colour,
    coalesce(sum(g.store_weeks), 0) AS store_weeks,
    coalesce(sum(g.units), 0) AS units_in_period,
    coalesce(sum(g.value), 0) AS value_in_period,
    coalesce(sum(CASE WHEN g.period_type = 'Promo' THEN g.store_weeks END), 0) AS promo_store_weeks,
    coalesce(sum(CASE WHEN g.period_type = 'Promo' THEN g.units END), 0) AS promo_units_in_period,
    coalesce(sum(CASE WHEN g.period_type = 'Promo' THEN g.value END), 0) AS promo_value_in_period,
    coalesce(sum(CASE WHEN g.period_type = 'Regular' THEN g.store_weeks END), 0) AS regular_store_weeks,
    coalesce(sum(CASE WHEN g.period_type = 'Regular' THEN g.units END), 0) AS regular_units_in_period,
    coalesce(sum(CASE WHEN g.period_type = 'Regular' THEN g.value END), 0) AS regular_value_in_period,
    coalesce(sum(g.esw), 0) AS esw, coalesce(sum(g.eu), 0) AS eu, coalesce(sum(g.ev), 0) AS ev
  FROM totals t
  LEFT JOIN win n ON n.dept_code = t.dept_code AND n.plu = t.plu AND n.colour IS NOT DISTINCT FROM t.colour
  LEFT JOIN gated g ON g.dept_code = t.dept_code AND g.plu = t.plu
                   AND g.colour IS NOT DISTINCT FROM t.colour
                   AND g.pcal_week_key BETWEEN n.week_start AND n.week_end
  GROUP BY t.dept_code, t.plu, t.colour
),
factor AS (
  SELECT m.dept_code,
    (sum(m.promo_units_in_period)::DOUBLE / CASE WHEN sum(m.promo_store_weeks) = 0 THEN 1
                                                 ELSE sum(m.promo_store_weeks) END)
    / nullif(sum(m.regular_units_in_period)::DOUBLE
             / CASE WHEN sum(m.regular_store_weeks) = 0 THEN 1 ELSE sum(m.regular_store_weeks) END, 0)
      AS promo_factor
  FROM measures m JOIN og o ON o.dept_code = m.dept_code AND o.plu = m.plu
                           AND o.colour IS NOT DISTINCT FROM m.colour
  WHERE o.option_grade = 1
  GROUP BY m.dept_code
),
bench AS (
  SELECT f.dept_code, f.plu, f.colour,
    sum(CASE WHEN f.store_grade >= 1 THEN coalesce(f.sales_units, 0) END)::DOUBLE
      / nullif(count(CASE WHEN f.store_grade >= 1 THEN 1 END), 0) AS mu1,
    sum(CASE WHEN f.store_grade >= 2 THEN coalesce(f.sales_units, 0) END)::DOUBLE
      / nullif(count(CASE WHEN f.store_grade >= 2 THEN 1 END), 0) AS mu2,
    sum(CASE WHEN f.store_grade >= 3 THEN coalesce(f.sales_units, 0) END)::DOUBLE
      / nullif(count(CASE WHEN f.store_grade >= 3 THEN 1 END), 0) AS mu3,
    sum(CASE WHEN f.store_grade >= 1 THEN coalesce(f.sales_value, 0) END)::DOUBLE
      / nullif(count(CASE WHEN f.store_grade >= 1 THEN 1 END), 0) AS mv1,
    sum(CASE WHEN f.store_grade >= 2 THEN coalesce(f.sales_value, 0) END)::DOUBLE
      / nullif(count(CASE WHEN f.store_grade >= 2 THEN 1 END), 0) AS mv2,
    sum(CASE WHEN f.store_grade >= 3 THEN coalesce(f.sales_value, 0) END)::DOUBLE
      / nullif(count(CASE WHEN f.store_grade >= 3 THEN 1 END), 0) AS mv3
  FROM fact f
  JOIN og o ON o.dept_code = f.dept_code AND o.plu = f.plu AND o.colour IS NOT DISTINCT FROM f.colour
  JOIN totals t ON t.dept_code = f.dept_code AND t.plu = f.plu AND t.colour IS NOT DISTINCT FROM f.colour
  WHERE o.option_grade = 1 AND t.sales_units >= 1000
  GROUP BY f.dept_code, f.plu, f.colour
),
bench_means AS (
  SELECT dept_code, avg(mu1) AS mu1, avg(mu2) AS mu2, avg(mu3) AS mu3,
         avg(mv1) AS mv1, avg(mv2) AS mv2, avg(mv3) AS mv3
  FROM bench GROUP BY dept_code
),
ratios AS (
  SELECT d.dept_code, g.grade,
    CASE WHEN m.mu1 IS NULL OR m.mu1 = 0 THEN NULL WHEN g.grade = 1 THEN 1.0::DOUBLE
         WHEN g.grade = 2 THEN m.mu2 / m.mu1 ELSE m.mu3 / m.mu1 END AS unit_ratio,
    CASE WHEN m.mv1 IS NULL OR m.mv1 = 0 THEN NULL WHEN g.grade = 1 THEN 1.0::DOUBLE
         WHEN g.grade = 2 THEN m.mv2 / m.mv1 ELSE m.mv3 / m.mv1 END AS value_ratio
  FROM (SELECT DISTINCT dept_code FROM totals) d
  CROSS JOIN (VALUES (1), (2), (3)) g(grade)
  LEFT JOIN bench_means m ON m.dept_code = d.dept_code
),
om0 AS (
  SELECT t.*, m.* EXCLUDE (dept_code, plu, colour), n.week_start, n.week_end,
    s.effective_weeks, s.avg_sell_through, o.option_grade,
    d.sku_name, d.class_name, d.subclass_code, d.merch_group, d.merch_season_type,
    d.merch_to_season, d.merch_type, d.initial_retail_price, d.sales_margin, d.vat,
    fa.promo_factor, r.unit_ratio, r.value_ratio, h.markdown_value AS ho_markdown,
    CASE WHEN tv.plu IS NOT NULL OR (tv.dept_code IS NOT NULL) THEN 1 ELSE 0 END AS tv_promo,
    CASE WHEN t.colour IS NULL THEN CAST(t.plu AS VARCHAR) ELSE CAST(t.plu AS VARCHAR) || ' ' || t.colour END AS option,
    CASE WHEN starts_with(t.colour, 'Multi') THEN 1 ELSE 0 END AS multi
  FROM totals t
  JOIN measures m ON m.dept_code = t.dept_code AND m.plu = t.plu AND m.colour IS NOT DISTINCT FROM t.colour
  LEFT JOIN win n ON n.dept_code = t.dept_code AND n.plu = t.plu AND n.colour IS NOT DISTINCT FROM t.colour
  LEFT JOIN wstats s ON s.dept_code = t.dept_code AND s.plu = t.plu AND s.colour IS NOT DISTINCT FROM t.colour
  LEFT JOIN og o ON o.dept_code = t.dept_code AND o.plu = t.plu AND o.colour IS NOT DISTINCT FROM t.colour
  LEFT JOIN dedup d ON d.dept_code = t.dept_code AND d.plu = t.plu AND d.colour IS NOT DISTINCT FROM t.colour
  LEFT JOIN factor fa ON fa.dept_code = t.dept_code
  LEFT JOIN ratios r ON r.dept_code = t.dept_code AND r.grade = o.option_grade AND o.option_grade IN (2, 3)
  LEFT JOIN hd_md h ON h.dept_code = t.dept_code AND h.plu = t.plu AND h.colour IS NOT DISTINCT FROM t.colour
  LEFT JOIN tv ON tv.dept_code = t.dept_code AND tv.plu = t.plu AND tv.colour IS NOT DISTINCT FROM t.colour
),
om1 AS (
  SELECT *,
    CASE WHEN units_in_period = 0 AND store_weeks = 0 THEN 0.0::DOUBLE
         ELSE units_in_period::DOUBLE / nullif(store_weeks, 0) END AS raw_ros,
    CASE WHEN value_in_period = 0 AND store_weeks = 0 THEN 0.0::DOUBLE
         ELSE value_in_period::DOUBLE / nullif(store_weeks, 0) END AS raw_ros_value,
    CASE WHEN eu = 0 AND esw = 0 THEN 0.0::DOUBLE ELSE eu::DOUBLE / nullif(esw, 0) END AS e_ros,
    CASE WHEN ev = 0 AND esw = 0 THEN 0.0::DOUBLE ELSE ev::DOUBLE / nullif(esw, 0) END AS e_ros_value,
    CASE WHEN value_in_period = 0 AND sales_value = 0 THEN 0.0::DOUBLE
         ELSE value_in_period::DOUBLE / nullif(sales_value, 0) END AS pct_total_sales_value,
    CASE WHEN units_in_period = 0 AND sales_units = 0 THEN 0.0::DOUBLE
         ELSE units_in_period::DOUBLE / nullif(sales_units, 0) END AS pct_total_sales_units,
    promo_units_in_period::DOUBLE / nullif(promo_store_weeks, 0) AS promo_ros,
    regular_units_in_period::DOUBLE / nullif(regular_store_weeks, 0) AS nonpromo_ros,
    CAST(trunc(-coalesce(ho_markdown, 0)) AS BIGINT) AS md
  FROM om0
),
om2 AS (
  SELECT *,
    CASE WHEN option_grade = 1 THEN raw_ros
         WHEN option_grade IN (2, 3) AND e_ros > 0 THEN e_ros END AS grade_ros,
    CASE WHEN option_grade = 1 THEN raw_ros_value
         WHEN option_grade IN (2, 3) AND e_ros > 0 THEN e_ros_value END AS grade_ros_value,
    CASE WHEN md <= 0 THEN 0.0::DOUBLE WHEN sales_value <= 0 THEN 1.0::DOUBLE
         ELSE md::DOUBLE / sales_value::DOUBLE END AS md_ratio
  FROM om1
),
om3 AS (
  SELECT *,
    CASE WHEN promo_units_in_period = 0 THEN grade_ros
         WHEN promo_factor IS NULL OR promo_factor = 0 THEN NULL
         ELSE (promo_units_in_period::DOUBLE / promo_factor + regular_units_in_period::DOUBLE)
              / nullif(store_weeks, 0) END AS promo_adjusted_ros,
    CASE WHEN promo_units_in_period = 0 THEN grade_ros_value
         WHEN promo_factor IS NULL OR promo_factor = 0 THEN NULL
         ELSE (promo_value_in_period::DOUBLE / promo_factor + regular_value_in_period::DOUBLE)
              / nullif(store_weeks, 0) END AS promo_adjusted_ros_value
  FROM om2
),
om AS (
  SELECT *,
    CASE WHEN option_grade IN (2, 3) THEN promo_adjusted_ros / nullif(unit_ratio, 0)
         ELSE promo_adjusted_ros END AS ros_final,
    CASE WHEN option_grade IN (2, 3) THEN promo_adjusted_ros_value / nullif(value_ratio, 0)
         ELSE promo_adjusted_ros_value END AS ros_value_final,
    units_in_period::DOUBLE / nullif(units_in_period + closing_stock_units, 0) AS sell_through_in_period,
    sales_units::DOUBLE / nullif(sales_units + closing_stock_units, 0) AS sell_through_total,
    CASE WHEN week_start = 0 AND week_end = 0 THEN 2 WHEN tv_promo = 1 THEN 3
         WHEN coalesce(effective_weeks, 0) <= 0.4::DOUBLE * (week_end - week_start + 1) THEN 4
         ELSE 0 END AS exclusion_code
  FROM om3
),
metrics AS (
  SELECT *, ros_value_final / nullif(vat, 0) * sales_margin AS ros_margin_value FROM om
),
cpa AS (
  SELECT dept_code, class_name, sum(sa) AS sales_retail_act, sum(ma) AS markdown_act,
         sum(sp) AS sales_retail_ap, sum(ma) AS markdown_ap, sum(ia) AS inflows_act,
         sum(ip) AS intake_ap
  FROM (
    SELECT k.dept_code, k.class_name, l.retail_value AS sa, NULL AS ma, NULL AS sp, NULL AS ia, NULL AS ip
    FROM (SELECT sku, coalesce(retail_value, 0) AS retail_value FROM lines) l JOIN skus k ON k.sku = l.sku
    UNION ALL
    SELECT k.dept_code, k.class_name, NULL, coalesce(c.markdown_value, 0), NULL, NULL, NULL
    FROM price_changes c JOIN skus k ON k.sku = c.sku, bounds b
    WHERE c.effective_date BETWEEN b.first_date AND b.last_date
    UNION ALL
    SELECT dept_code, class_name, NULL, NULL, coalesce(plan_sales_value, 0),
           coalesce(act_inflows_value, 0), coalesce(plan_intake_value, 0)
    FROM merch_plan WHERE pcal_week_key BETWEEN 1001 AND 1078
  ) GROUP BY dept_code, class_name
),
class_perf AS (
  SELECT *,
    CASE WHEN substr(dept_code, 3, 1) = '2' THEN
           CASE WHEN nullif(intake_ap, 0) IS NOT NULL
                     AND sales_retail_ap::DOUBLE * inflows_act::DOUBLE / intake_ap::DOUBLE <> 0
                THEN sales_retail_act::DOUBLE
                     / (sales_retail_ap::DOUBLE * inflows_act::DOUBLE / intake_ap::DOUBLE) - 1
                WHEN sales_retail_act > 0 THEN 'Infinity'::DOUBLE END
         ELSE CASE WHEN nullif(sales_retail_ap, 0) IS NOT NULL
                   THEN sales_retail_act::DOUBLE / sales_retail_ap::DOUBLE - 1
                   WHEN sales_retail_act > 0 THEN 'Infinity'::DOUBLE END END AS perf
  FROM cpa
),
class_tiers AS (
  SELECT dept_code, class_name, perf,
    CASE WHEN substr(dept_code, 3, 1) = '2' THEN
           CASE WHEN perf > 0.05 THEN 0.3 WHEN perf > -0.05 THEN 0.25 ELSE 0.2 END
         ELSE CASE WHEN perf > 0.05 THEN 0.4 WHEN perf > -0.05 THEN 0.3 ELSE 0.2 END END::DOUBLE AS tier1,
    CASE WHEN substr(dept_code, 3, 1) = '2' THEN
           CASE WHEN perf > 0.05 THEN 0.6 WHEN perf > -0.05 THEN 0.5 ELSE 0.4 END
         ELSE CASE WHEN perf > 0.05 THEN 0.8 WHEN perf > -0.05 THEN 0.65 ELSE 0.5 END END::DOUBLE AS tier2,
    CASE WHEN substr(dept_code, 3, 1) = '2' THEN
           CASE WHEN perf > 0.05 THEN 0.8 WHEN perf > -0.05 THEN 0.75 ELSE 0.7 END END::DOUBLE AS tier3
  FROM class_perf
),
dept_sums AS (
  SELECT dept_code, sum(sales_retail_act) AS sa, sum(markdown_act) AS ma,
         sum(sales_retail_ap) AS sp, sum(markdown_ap) AS mp, sum(inflows_act) AS ia,
         sum(intake_ap) AS ip
  FROM cpa GROUP BY dept_code
),
dept_perf AS (
  SELECT dept_code,
    CASE WHEN substr(dept_code, 3, 1) = '2' THEN
           sa::DOUBLE / CASE WHEN ip = 0 OR ip IS NULL
                               OR sp::DOUBLE * ia::DOUBLE / ip::DOUBLE - 1 <= 0
                               OR sp::DOUBLE * ia::DOUBLE / ip::DOUBLE - 1 IS NULL THEN 1.0::DOUBLE
                             ELSE sp::DOUBLE * ia::DOUBLE / ip::DOUBLE - 1 END
         ELSE CASE WHEN nullif(sp, 0) IS NOT NULL THEN sa::DOUBLE / sp::DOUBLE - 1
                   WHEN sa > 0 THEN 'Infinity'::DOUBLE END END AS st_perf,
    1 - ma::DOUBLE / nullif(mp, 0)::DOUBLE AS md_perf
  FROM dept_sums
),
dept_tiers AS (
  SELECT dept_code, st_perf, md_perf,
    CASE WHEN st_perf > 0.05 THEN 0.4 WHEN st_perf >= -0.05 THEN 0.3 ELSE 0.2 END::DOUBLE AS st1,
    CASE WHEN st_perf > 0.05 THEN 0.8 WHEN st_perf >= -0.05 THEN 0.65 ELSE 0.5 END::DOUBLE AS st2,
    CASE WHEN md_perf > 0.05 THEN 0.8 WHEN md_perf >= -0.05 THEN 0.6 ELSE 0.4 END::DOUBLE AS m1,
    CASE WHEN md_perf > 0.05 THEN 1.5 WHEN md_perf >= -0.05 THEN 1.2 ELSE 0.9 END::DOUBLE AS m2
  FROM dept_perf
),
pc AS (
  SELECT m.*, ct.tier1, ct.tier2, ct.tier3,
    CASE WHEN m.merch_type = 'Y' THEN 'Y' ELSE 'NonY' END AS peer_group,
    substr(m.dept_code, 3, 1) = '2' AS hardline
  FROM metrics m JOIN class_tiers ct ON ct.dept_code = m.dept_code AND ct.class_name = m.class_name
),
pc_counts AS (
  SELECT *,
    CASE WHEN exclusion_code = 0 THEN count(CASE WHEN exclusion_code = 0 THEN 1 END)
         OVER (PARTITION BY dept_code, class_name) END AS n_class,
    CASE WHEN exclusion_code = 0 THEN count(CASE WHEN exclusion_code = 0 THEN 1 END)
         OVER (PARTITION BY dept_code, peer_group) END AS n_peer
  FROM pc
),
ranked_ros AS (
  SELECT dept_code, class_name, hardline, ros_value_final AS v, ros_margin_value AS mv, tier1, tier2, tier3,
    row_number() OVER (PARTITION BY dept_code, class_name ORDER BY ros_value_final DESC NULLS LAST) AS rk,
    row_number() OVER (PARTITION BY dept_code, class_name ORDER BY ros_margin_value DESC NULLS LAST) AS mrk,
    count(*) OVER (PARTITION BY dept_code, class_name) AS n
  FROM pc WHERE exclusion_code = 0
),
ros_cuts AS (
  SELECT dept_code, class_name,
    min(CASE WHEN rk <= ceil(tier1 * n) THEN v END) AS cut1,
    min(CASE WHEN rk > ceil(tier1 * n) AND rk <= ceil(tier2 * n) THEN v END) AS cut2,
    min(CASE WHEN hardline AND rk > ceil(tier2 * n) AND rk <= ceil(tier3 * n) THEN v END) AS cut3,
    min(CASE WHEN hardline AND mrk <= ceil(tier1 * n) THEN mv END) AS m_cut1,
    min(CASE WHEN hardline AND mrk > ceil(tier1 * n) AND mrk <= ceil(tier2 * n) THEN mv END) AS m_cut2,
    min(CASE WHEN hardline AND mrk > ceil(tier2 * n) AND mrk <= ceil(tier3 * n) THEN mv END) AS m_cut3,
    bool_or(hardline) AS hardline
  FROM ranked_ros GROUP BY dept_code, class_name
),
ranked_st AS (
  SELECT p.dept_code, p.peer_group, p.avg_sell_through AS v, t.st1, t.st2,
    row_number() OVER (PARTITION BY p.dept_code, p.peer_group ORDER BY p.avg_sell_through DESC NULLS LAST) AS rk,
    count(*) OVER (PARTITION BY p.dept_code, p.peer_group) AS n
  FROM pc p JOIN dept_tiers t ON t.dept_code = p.dept_code WHERE p.exclusion_code = 0
),
st_cuts AS (
  SELECT dept_code, peer_group,
    min(CASE WHEN rk <= ceil(st1 * n) THEN v END) AS st_cut1,
    min(CASE WHEN rk > ceil(st1 * n) AND rk <= ceil(st2 * n) THEN v END) AS st_cut2
  FROM ranked_st GROUP BY dept_code, peer_group
),
md_cuts AS (
  SELECT p.dept_code, p.peer_group,
    sum(p.md)::DOUBLE / nullif(sum(p.sales_value), 0)::DOUBLE * any_value(t.m1) AS md_cut1,
    sum(p.md)::DOUBLE / nullif(sum(p.sales_value), 0)::DOUBLE * any_value(t.m2) AS md_cut2
  FROM pc p LEFT JOIN dept_tiers t ON t.dept_code = p.dept_code
  WHERE NOT p.hardline AND p.exclusion_code = 0
  GROUP BY p.dept_code, p.peer_group
),
scored0 AS (
  SELECT p.*, r.cut1, r.cut2, r.cut3, r.m_cut1, r.m_cut2, r.m_cut3, s.st_cut1, s.st_cut2,
         d.md_cut1, d.md_cut2,
    CASE WHEN r.cut1 IS NULL AND r.cut2 IS NULL AND r.cut3 IS NULL THEN NULL
         WHEN p.hardline THEN CASE WHEN p.ros_value_final >= r.cut1 THEN 1.5
                                   WHEN p.ros_value_final >= r.cut2 THEN 1.0
                                   WHEN p.ros_value_final >= r.cut3 THEN 0.5 ELSE 0.0 END
         ELSE CASE WHEN p.ros_value_final >= r.cut1 THEN 1.0
                   WHEN p.ros_value_final >= r.cut2 THEN 0.5 ELSE 0.0 END END::DOUBLE AS ros_score,
    CASE WHEN NOT p.hardline THEN NULL
         WHEN r.m_cut1 IS NULL AND r.m_cut2 IS NULL AND r.m_cut3 IS NULL THEN NULL
         WHEN p.ros_margin_value >= r.m_cut1 THEN 1.5 WHEN p.ros_margin_value >= r.m_cut2 THEN 1.0
         WHEN p.ros_margin_value >= r.m_cut3 THEN 0.5 ELSE 0.0 END::DOUBLE AS ros_margin_score,
    CASE WHEN s.st_cut1 IS NULL AND s.st_cut2 IS NULL THEN NULL
         WHEN p.avg_sell_through >= s.st_cut1 THEN 1.0
         WHEN p.avg_sell_through >= s.st_cut2 THEN 0.5 ELSE 0.0 END::DOUBLE AS sell_through_score,
    CASE WHEN p.hardline THEN NULL
         WHEN (CASE WHEN p.exclusion_code <> 0 THEN 0.0 ELSE p.md_ratio END) = 0 THEN 1.0
         WHEN p.md_ratio <= d.md_cut1 THEN 1.0
         WHEN p.md_ratio <= d.md_cut2 THEN 0.5 ELSE 0.0 END::DOUBLE AS md_score
  FROM pc_counts p
  LEFT JOIN ros_cuts r ON r.dept_code = p.dept_code AND r.class_name = p.class_name
  LEFT JOIN st_cuts s ON s.dept_code = p.dept_code AND s.peer_group = p.peer_group
  LEFT JOIN md_cuts d ON d.dept_code = p.dept_code AND d.peer_group = p.peer_group
),
scored AS (
  SELECT *,
    CASE WHEN hardline THEN
           CASE WHEN merch_type = 'Y' THEN total_hl_y ELSE total_hl END
         ELSE ros_score + md_score + sell_through_score END AS total_score
  FROM (SELECT *, ros_score + ros_margin_score AS total_hl_y,
               ros_score + ros_margin_score + sell_through_score AS total_hl FROM scored0)
),
labelled AS (
  SELECT *,
    CASE WHEN hardline THEN
           CASE WHEN total_score >= (CASE WHEN merch_type = 'Y' THEN 2.5 ELSE 3.0 END) THEN '01_HIT'
                WHEN total_score >= 1.5 THEN '02_MID' ELSE '03_KIT' END
         ELSE CASE WHEN total_score > 2 THEN '01_HIT' WHEN total_score > 1 THEN '02_MID'
                   ELSE '03_KIT' END END AS label
  FROM scored
)
