-- class_plan_actual
SELECT dept_code, class_name, sales_retail_act, markdown_act, sales_retail_ap, markdown_ap, inflows_act, intake_ap FROM cpa
