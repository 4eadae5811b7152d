-- final_grade_by_characteristic: appended to the common grading expressions.
SELECT CharID, final_DQL, count(*) AS n FROM review GROUP BY CharID, final_DQL
