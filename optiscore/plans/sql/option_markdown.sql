-- option_markdown
SELECT dept_code, plu, colour, markdown_value FROM hd_md
