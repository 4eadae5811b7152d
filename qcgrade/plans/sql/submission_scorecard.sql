-- submission_scorecard: appended to the common grading expressions.
SELECT p.SubID, count(*) AS results,
       count(*) FILTER (WHERE p.ActivityType IS NOT NULL AND p.ActivityType NOT IN ('FM', 'FMC', 'FMDL', 'LSR')) AS qc,
       count(*) FILTER (WHERE p.ActivityType IN ('QFQMR', 'QLQD')) AS duplicates,
       (SELECT count(DISTINCT m.ActGrpID) FROM members m WHERE m.SubID IS NOT DISTINCT FROM p.SubID) AS groups,
       count(*) FILTER (WHERE r.final_DQL IN ('A', 'B', 'C', 'E')) AS graded,
       count(*) FILTER (WHERE r.final_DQL = 'Anom') AS review,
       100.0 * count(*) FILTER (WHERE r.final_DQL = 'Anom') / count(*) AS review_pct,
       min(p.StartDateTime) AS first_sample, max(p.StartDateTime) AS last_sample
FROM preliminary p JOIN review r ON r.ResultID = p.ResultID
GROUP BY p.SubID
