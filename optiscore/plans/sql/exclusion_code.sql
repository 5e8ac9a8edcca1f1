-- exclusion_code
SELECT dept_code, plu, colour, exclusion_code FROM metrics
