-- assign_group_grades: appended to the common grading expressions.
SELECT ResultID, ActGrpID, CharID, group_grade, count(*) AS n
FROM assigned GROUP BY ResultID, ActGrpID, CharID, group_grade
