-- Joins every standard to every value and counts each value once.
, judged AS (
  SELECT p.ResultID, p.MLocID, p.CharID,
         bool_or(w.ProtectiveMin IS NOT NULL OR w.ProtectiveMax IS NOT NULL) AS has_limit,
         bool_or(coalesce(p.Result < w.ProtectiveMin, FALSE) OR coalesce(p.Result > w.ProtectiveMax, FALSE)) AS breaks,
         bool_or(coalesce(p.Result < w.LessProtectiveMin, FALSE) OR coalesce(p.Result > w.LessProtectiveMax, FALSE)) AS breaks_both
  FROM preliminary p JOIN wq_standards w ON w.CharID = p.CharID AND lower(w.Unit) = lower(p.Unit)
  WHERE p.prelim_DQL IN ('A', 'B') AND p.ActivityType IN ('FM', 'FMC', 'FMDL', 'LSR')
        AND p.Result IS NOT NULL AND NOT isnan(p.Result) AND p.Result <> -9999
  GROUP BY p.ResultID, p.MLocID, p.CharID
)
SELECT MLocID, CharID, count(*) AS results, count(*) FILTER (WHERE breaks) AS violations,
       count(*) FILTER (WHERE breaks_both) AS severe, 100.0 * count(*) FILTER (WHERE breaks) / count(*) AS violation_pct
FROM judged WHERE has_limit GROUP BY MLocID, CharID
