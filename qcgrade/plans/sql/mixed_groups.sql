-- mixed_groups: appended to the common grading expressions.
SELECT ActGrpID, CharID, SubID FROM grades WHERE group_grade = 'Mixed'
