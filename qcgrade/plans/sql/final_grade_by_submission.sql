-- final_grade_by_submission: appended to the common grading expressions.
SELECT p.SubID, count(*) AS results,
       count(*) FILTER (WHERE r.final_DQL = 'A') AS n_a, count(*) FILTER (WHERE r.final_DQL = 'B') AS n_b,
       count(*) FILTER (WHERE r.final_DQL = 'C') AS n_c, count(*) FILTER (WHERE r.final_DQL = 'E') AS n_e,
       count(*) FILTER (WHERE r.final_DQL = 'Anom') AS n_anom,
       count(*) FILTER (WHERE r.final_DQL IS NULL OR r.final_DQL NOT IN ('A', 'B', 'C', 'E', 'Anom')) AS n_other,
       100.0 * count(*) FILTER (WHERE r.final_DQL = 'Anom') / count(*) AS pct_review
FROM review r JOIN preliminary p ON p.ResultID = r.ResultID
GROUP BY p.SubID
