-- anomaly_code_tally: appended to the common grading expressions.
SELECT c.code, count(*) AS flags, count(DISTINCT c.ResultID) AS results,
       count(*) FILTER (WHERE c.ResultID IN (SELECT ResultID FROM pending)) AS pending_flags
FROM classified c GROUP BY c.code
