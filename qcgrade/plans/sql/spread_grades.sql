-- spread_grades: appended to the common grading expressions.
SELECT ResultID, spread_grade FROM spread
