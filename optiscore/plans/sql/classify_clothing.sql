-- classify_clothing
SELECT dept_code, option, total_score, label FROM labelled WHERE NOT hardline
