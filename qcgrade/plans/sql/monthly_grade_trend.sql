-- monthly_grade_trend: appended to the common grading expressions.
SELECT CAST(date_trunc('month', StartDateTime) AS DATE) AS month, final_DQL, count(*) AS n
FROM review GROUP BY 1, 2
