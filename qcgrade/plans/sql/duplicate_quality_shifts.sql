-- Counts rising and falling pairs across every point of a series.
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
),
precision AS (
  SELECT d.ResultID, d.ActivityType, d.CharID, b.partner AS partner_ResultID, d.x AS duplicate_value, b.x AS partner_value,
         CASE WHEN d.measured AND b.measured AND abs(d.x) + abs(b.x) <> 0
              THEN 200 * abs(d.x - b.x) / (abs(d.x) + abs(b.x)) END AS difference_pct
  FROM sampled d LEFT JOIN best b USING (ResultID)
  WHERE d.ActivityType IN ('QFQMR', 'QLQD')
),
series AS (
  SELECT s.MLocID, s.CharID, s.ResultID, round(p.difference_pct, 6) AS x,
         row_number() OVER (PARTITION BY s.MLocID, s.CharID ORDER BY s.t, s.ResultID) AS i,
         count(*) OVER (PARTITION BY s.MLocID, s.CharID) AS n
  FROM sampled s JOIN precision p USING (ResultID) WHERE p.difference_pct IS NOT NULL AND NOT isnan(p.difference_pct)
),
points AS (
  SELECT c.MLocID, c.CharID, c.n, c.i, c.ResultID,
         CAST(sum(CASE WHEN b.x > a.x THEN 1 WHEN b.x < a.x THEN -1 ELSE 0 END) AS BIGINT) AS u
  FROM series c JOIN series a ON a.MLocID = c.MLocID AND a.CharID = c.CharID AND a.i <= c.i
       JOIN series b ON b.MLocID = c.MLocID AND b.CharID = c.CharID AND b.i > c.i
  GROUP BY ALL
),
shift AS (
  SELECT * FROM points QUALIFY row_number() OVER (PARTITION BY MLocID, CharID ORDER BY abs(u) DESC, i) = 1
)
SELECT k.MLocID, k.CharID, k.n AS duplicates, k.ResultID AS last_ResultID, k.u,
       least(1.0, 2 * exp(-6.0 * k.u * k.u / (k.n * k.n * k.n + k.n * k.n))) AS p_value,
       avg(s.x) FILTER (WHERE s.i <= k.i) AS mean_before, avg(s.x) FILTER (WHERE s.i > k.i) AS mean_after
FROM shift k JOIN series s USING (MLocID, CharID)
GROUP BY k.MLocID, k.CharID, k.n, k.ResultID, k.u
