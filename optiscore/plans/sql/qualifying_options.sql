-- qualifying_options
SELECT dept_code, plu, colour, units FROM qual
