-- markdown_score
SELECT dept_code, option, md_score FROM labelled WHERE NOT hardline
