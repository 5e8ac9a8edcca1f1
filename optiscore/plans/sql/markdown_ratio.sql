-- markdown_ratio
SELECT dept_code, plu, colour, md, md_ratio FROM metrics
