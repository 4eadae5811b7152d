-- Pairs every duplicate with all its possible partners and keeps the best one.
, sampled AS (
  SELECT r.ResultID, r.CharID, lower(r.Unit) AS unit, r.Result AS x, a.SubID, a.MLocID, a.ActivityType, a.StartDateTime AS t,
         r.Result IS NOT NULL AND NOT isnan(r.Result) AND r.Result <> -9999 AS measured
  FROM results r JOIN activities a ON a.ActivityID = r.ActivityID
),
best AS (
  SELECT d.ResultID, p.ResultID AS partner, p.x, p.measured
  FROM sampled d JOIN sampled p ON p.SubID = d.SubID AND p.MLocID = d.MLocID AND p.CharID = d.CharID
       AND p.unit IS NOT DISTINCT FROM d.unit AND p.t BETWEEN d.t - INTERVAL 15 MINUTE AND d.t
  WHERE d.ActivityType IN ('QFQMR', 'QLQD') AND p.ActivityType IN ('FM', 'FMC', 'FMDL', 'LSR')
  QUALIFY row_number() OVER (PARTITION BY d.ResultID ORDER BY p.t DESC, p.ResultID) = 1
)
SELECT d.ResultID, d.ActivityType, d.CharID, b.partner AS partner_ResultID, d.x AS duplicate_value, b.x AS partner_value,
       CASE WHEN d.measured AND b.measured AND abs(d.x) + abs(b.x) <> 0
            THEN 200 * abs(d.x - b.x) / (abs(d.x) + abs(b.x)) END AS difference_pct
FROM sampled d LEFT JOIN best b USING (ResultID)
WHERE d.ActivityType IN ('QFQMR', 'QLQD')
