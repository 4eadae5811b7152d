-- worst_grade_per_timestamp: appended to the common grading expressions.
SELECT m.ActGrpID, m.CharID, m.StartDateTime,
       CASE WHEN bool_and(m.AgencyPREC IS NOT NULL) THEN max(m.AgencyPREC) END AS worst_grade,
       count(DISTINCT m.ResultID) AS n_duplicates
FROM members m
WHERE m.ActivityType IN ('QFQMR', 'QLQD')
  AND EXISTS (SELECT 1 FROM grades g WHERE g.group_grade = 'Mixed' AND g.ActGrpID = m.ActGrpID AND g.CharID = m.CharID)
GROUP BY m.ActGrpID, m.CharID, m.StartDateTime
