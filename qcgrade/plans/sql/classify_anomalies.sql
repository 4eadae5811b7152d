-- classify_anomalies: appended to the common grading expressions.
SELECT AnomalyID, ResultID, AnomalyType, code FROM classified
