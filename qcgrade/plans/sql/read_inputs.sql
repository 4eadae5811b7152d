-- read_inputs: appended to the common grading expressions.
SELECT 'results' AS table_name, count(*) AS row_count FROM results
UNION ALL SELECT 'activities', count(*) FROM activities
UNION ALL SELECT 'activity_groups', count(*) FROM activity_groups
UNION ALL SELECT 'anomalies', count(*) FROM anomalies
