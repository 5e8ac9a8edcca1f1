-- classify_hardline
SELECT dept_code, option, total_score, label FROM labelled WHERE hardline
