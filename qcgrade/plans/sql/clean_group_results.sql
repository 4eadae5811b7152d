-- clean_group_results: appended to the common grading expressions.
SELECT ResultID, ActivityID, CharID, SubID, ActivityType, StartDateTime, AgencyPREC, ActGrpID
FROM members WHERE ActGrpID IN (SELECT ActGrpID FROM (SELECT m.ActGrpID,
       first(m.SubID ORDER BY m.ActivityID NULLS LAST, m.ResultID) AS SubID,
       CASE WHEN bool_and(r.final_DQL IS NOT NULL) THEN sum(CASE WHEN r.final_DQL = 'A' THEN 1 ELSE 0 END) END AS sum_a,
       CASE WHEN bool_and(r.final_DQL IS NOT NULL) THEN sum(CASE WHEN r.final_DQL = 'B' THEN 1 ELSE 0 END) END AS sum_b,
       CASE WHEN bool_and(r.final_DQL IS NOT NULL) THEN sum(CASE WHEN r.final_DQL = 'C' THEN 1 ELSE 0 END) END AS sum_c,
       CASE WHEN bool_and(r.final_DQL IS NOT NULL) THEN sum(CASE WHEN r.final_DQL = 'E' THEN 1 ELSE 0 END) END AS sum_e,
       CASE WHEN bool_and(r.final_DQL IS NOT NULL) THEN sum(CASE WHEN r.final_DQL = 'Anom' THEN 1 ELSE 0 END) END AS sum_anom
FROM members m LEFT JOIN review r ON r.ResultID = m.ResultID
GROUP BY m.ActGrpID) WHERE sum_anom = 0)
