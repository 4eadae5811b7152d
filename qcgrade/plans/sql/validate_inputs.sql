-- validate_inputs: appended to the common grading expressions.
SELECT 'results' AS table_name, ResultID AS row_key, 'null_activity' AS issue FROM results WHERE ActivityID IS NULL
UNION ALL SELECT 'results', ResultID, 'unknown_activity' FROM results r
  WHERE ActivityID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM activities a WHERE a.ActivityID = r.ActivityID)
UNION ALL SELECT 'activities', ActivityID, 'null_type' FROM activities WHERE ActivityType IS NULL
UNION ALL SELECT 'activities', ActivityID, 'null_time' FROM activities WHERE StartDateTime IS NULL
UNION ALL SELECT 'activities', ActivityID, 'null_submission' FROM activities WHERE SubID IS NULL
UNION ALL SELECT 'activity_groups', ActivityID, 'unknown_activity' FROM activity_groups g
  WHERE NOT EXISTS (SELECT 1 FROM activities a WHERE a.ActivityID = g.ActivityID)
UNION ALL SELECT 'activity_groups', ActivityID, 'null_group' FROM activity_groups WHERE ActGrpID IS NULL
UNION ALL SELECT 'activity_groups', ActivityID, 'repeated_row' FROM (
  SELECT ActivityID, row_number() OVER (PARTITION BY ActivityID, ActGrpID, AG2AComment) AS copy_no FROM activity_groups
) WHERE copy_no > 1
UNION ALL SELECT 'anomalies', CAST(AnomalyID AS VARCHAR), 'unknown_type' FROM classified WHERE code IS NULL
UNION ALL SELECT 'anomalies', CAST(AnomalyID AS VARCHAR), 'unknown_result' FROM anomalies n
  WHERE NOT EXISTS (SELECT 1 FROM results r WHERE r.ResultID = n.ResultID)
