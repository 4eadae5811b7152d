-- trace_group_timeline: appended to the common grading expressions.
SELECT v.pos AS position, v.ResultID, v.t AS StartDateTime, v.g AS AgencyPREC, v.is_latest,
       v.applicable_after, v.latest_time, w.worst_grade
FROM validity v
JOIN (SELECT ActGrpID, CharID FROM validity GROUP BY ActGrpID, CharID
      ORDER BY count(*) DESC, ActGrpID, CharID LIMIT 1) pick
  ON pick.ActGrpID = v.ActGrpID AND pick.CharID = v.CharID
LEFT JOIN (SELECT ActGrpID, CharID, t, CASE WHEN bool_and(g IS NOT NULL) THEN max(g) END AS worst_grade
           FROM qc_mod GROUP BY ActGrpID, CharID, t) w
  ON w.ActGrpID = v.ActGrpID AND w.CharID = v.CharID AND w.t IS NOT DISTINCT FROM v.t
