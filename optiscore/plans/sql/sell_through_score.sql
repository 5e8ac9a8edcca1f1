-- sell_through_score
SELECT dept_code, option, sell_through_score FROM labelled
