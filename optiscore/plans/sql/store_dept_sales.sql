-- store_dept_sales
SELECT dept_code, store_number, store_company, dept_sales_value FROM sds
