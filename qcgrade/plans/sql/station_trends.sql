-- Compares all monthly medians of a series with each other.
, monthly AS (
  SELECT MLocID, CharID, lower(Unit) AS unit, year(StartDateTime) AS y, month(StartDateTime) AS m,
         list_sort(list(Result))[(count(*) + 1) // 2] AS x
  FROM preliminary
  WHERE prelim_DQL IN ('A', 'B') AND ActivityType IN ('FM', 'FMC', 'FMDL', 'LSR') AND StartDateTime IS NOT NULL
        AND MLocID IS NOT NULL AND isfinite(Result) AND Result <> -9999
  GROUP BY ALL
),
pairs AS (
  SELECT a.MLocID, a.CharID, a.unit, sign(b.x - a.x) AS up, (b.x - a.x) / (b.y - a.y) AS slope
  FROM monthly a JOIN monthly b ON b.MLocID = a.MLocID AND b.CharID = a.CharID AND b.unit IS NOT DISTINCT FROM a.unit
       AND b.m = a.m AND b.y > a.y
),
tied AS (
  SELECT MLocID, CharID, unit, m, count(*) AS t FROM monthly GROUP BY MLocID, CharID, unit, m, x
),
season AS (
  SELECT MLocID, CharID, unit, m, sum(t) AS n, sum(t * (t - 1) * (2 * t + 5)) AS ties FROM tied GROUP BY ALL
),
variance AS (
  SELECT MLocID, CharID, unit, sum(n * (n - 1) * (2 * n + 5) - ties) / 18 AS v FROM season GROUP BY ALL
)
SELECT p.MLocID, p.CharID, p.unit, count(*) AS comparisons, CAST(sum(up) AS BIGINT) AS s, median(slope) AS slope,
       CASE WHEN sum(up) = 0 THEN 0.0 ELSE (sum(up) - sign(sum(up))) / sqrt(any_value(v)) END AS z
FROM pairs p JOIN variance v ON v.MLocID = p.MLocID AND v.CharID = p.CharID AND v.unit IS NOT DISTINCT FROM p.unit
GROUP BY p.MLocID, p.CharID, p.unit
