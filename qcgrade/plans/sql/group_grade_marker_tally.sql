-- group_grade_marker_tally: appended to the common grading expressions.
SELECT group_grade, count(*) AS n, count(*) FILTER (WHERE ActGrpID = 'XXXX') AS pool_rows
FROM grades GROUP BY group_grade
