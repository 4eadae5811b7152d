-- mixed_group_spread_summary: appended to the common grading expressions.
SELECT k.ActGrpID, k.CharID, k.m,
       count(DISTINCT CASE WHEN t.ActivityType IN ('QFQMR', 'QLQD') THEN t.ResultID END) AS duplicates,
       count(DISTINCT CASE WHEN t.ActivityType IN ('QFQMR', 'QLQD') THEN t.AgencyPREC END) AS distinct_grades,
       count(DISTINCT t.ResultID) AS results,
       count(DISTINCT s.ResultID) AS spread,
       count(DISTINCT t.ResultID) - count(DISTINCT s.ResultID) AS unspread
FROM (SELECT ActGrpID, CharID, count(*) AS m FROM grades WHERE group_grade = 'Mixed' GROUP BY ActGrpID, CharID) k
JOIN members t ON t.ActGrpID = k.ActGrpID AND t.CharID = k.CharID
LEFT JOIN (SELECT DISTINCT ResultID, ActGrpID, CharID FROM spread_by_key) s
  ON s.ResultID = t.ResultID AND s.ActGrpID = t.ActGrpID AND s.CharID = t.CharID
GROUP BY k.ActGrpID, k.CharID, k.m
