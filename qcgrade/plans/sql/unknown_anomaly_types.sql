-- unknown_anomaly_types: appended to the common grading expressions.
SELECT c.AnomalyType, count(*) AS flags, count(DISTINCT c.ResultID) AS results,
       count(DISTINCT CASE WHEN c.ResultID IN (SELECT ResultID FROM pending) THEN c.ResultID END) AS pending
FROM classified c WHERE c.code IS NULL GROUP BY c.AnomalyType
