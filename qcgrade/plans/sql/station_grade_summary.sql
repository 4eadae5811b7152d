-- station_grade_summary: appended to the common grading expressions.
SELECT a.MLocID, r.CharID, count(*) AS results,
       count(*) FILTER (WHERE r.final_DQL = 'A') AS n_a, count(*) FILTER (WHERE r.final_DQL = 'B') AS n_b,
       count(*) FILTER (WHERE r.final_DQL = 'C') AS n_c, count(*) FILTER (WHERE r.final_DQL = 'E') AS n_e,
       count(*) FILTER (WHERE r.final_DQL = 'Anom') AS n_anom
FROM review r LEFT JOIN activities a ON a.ActivityID = r.ActivityID
GROUP BY a.MLocID, r.CharID
