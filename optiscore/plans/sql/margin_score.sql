-- margin_score
SELECT dept_code, option, class_name, m_cut1, m_cut2, m_cut3, ros_margin_score FROM labelled WHERE hardline
