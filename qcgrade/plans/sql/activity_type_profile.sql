-- activity_type_profile: appended to the common grading expressions.
SELECT a.ActivityType,
       CASE WHEN a.ActivityType IS NULL THEN 'unknown'
            WHEN a.ActivityType IN ('FM', 'FMC', 'FMDL', 'LSR') THEN 'routine'
            WHEN a.ActivityType IN ('QFQMR', 'QLQD') THEN 'duplicate' ELSE 'other_qc' END AS role,
       count(*) AS activities, coalesce(sum(pc.n), 0) AS pending
FROM activities a LEFT JOIN (SELECT ActivityID, count(*) AS n FROM pending GROUP BY ActivityID) pc
  ON pc.ActivityID = a.ActivityID
GROUP BY a.ActivityType
