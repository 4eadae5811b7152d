-- grade_tally: appended to the common grading expressions.
SELECT final_DQL, count(*) AS n FROM review GROUP BY final_DQL
