-- grade_groups: appended to the common grading expressions.
SELECT ActGrpID, CharID, SubID, group_grade FROM grades
