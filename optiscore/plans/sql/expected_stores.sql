-- expected_stores
SELECT dept_code, plu, colour, expected_stores FROM expected
