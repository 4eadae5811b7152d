-- status_breakdown: appended to the common grading expressions.
SELECT RsltStatus, count(*) AS n, coalesce(lower(RsltStatus) = 'preliminary', false) AS graded
FROM results GROUP BY RsltStatus
