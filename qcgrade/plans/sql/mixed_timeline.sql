-- mixed_timeline: appended to the common grading expressions.
SELECT m.ResultID, m.ActivityID, m.ActGrpID, m.CharID, m.SubID, m.ActivityType, m.StartDateTime,
       m.AgencyPREC, k.m, coalesce(m.ActivityType IN ('QFQMR', 'QLQD'), false) AS is_duplicate
FROM members m
JOIN (SELECT ActGrpID, CharID, count(*) AS m FROM grades WHERE group_grade = 'Mixed' GROUP BY ActGrpID, CharID) k
  ON k.ActGrpID = m.ActGrpID AND k.CharID = m.CharID
