-- Detects every flag type on its own and sets the result beside the stored flags.
, sampled AS (
  SELECT r.ResultID, r.CharID, r.Unit, r.Result AS x, a.SubID, a.MLocID
  FROM results r LEFT JOIN activities a ON a.ActivityID = r.ActivityID
  WHERE r.Result IS NOT NULL AND NOT isnan(r.Result) AND r.Result <> -9999
),
-- The value at rank ceil(p percent of the values), per submission, station and characteristic.
by_submission AS (
  SELECT SubID, CharID, list_sort(list(x)) AS xs, count(*) AS n FROM sampled WHERE SubID IS NOT NULL GROUP BY ALL
),
by_station AS (
  SELECT SubID, MLocID, CharID, list_sort(list(x)) AS xs, count(*) AS n
  FROM sampled WHERE SubID IS NOT NULL AND MLocID IS NOT NULL GROUP BY ALL
),
ambient AS (
  SELECT CharID, list_sort(list(x)) AS xs, count(*) AS n FROM sampled GROUP BY ALL
),
detected AS (
  SELECT ResultID, 'Lowest5%SubmValues' AS AnomalyType FROM sampled JOIN by_submission USING (SubID, CharID) WHERE x < xs[(5 * n + 99) // 100]
  UNION SELECT ResultID, 'Highest95%SubmValues' FROM sampled JOIN by_submission USING (SubID, CharID) WHERE x > xs[(95 * n + 99) // 100]
  UNION SELECT ResultID, 'Lowest10%SubmValues' FROM sampled JOIN by_submission USING (SubID, CharID) WHERE x < xs[(10 * n + 99) // 100]
  UNION SELECT ResultID, 'Highest90%SubmValues' FROM sampled JOIN by_submission USING (SubID, CharID) WHERE x > xs[(90 * n + 99) // 100]
  UNION SELECT ResultID, 'Lowest5%SubmStnValues' FROM sampled JOIN by_station USING (SubID, MLocID, CharID) WHERE x < xs[(5 * n + 99) // 100]
  UNION SELECT ResultID, 'Highest95%SubmStnValues' FROM sampled JOIN by_station USING (SubID, MLocID, CharID) WHERE x > xs[(95 * n + 99) // 100]
  UNION SELECT ResultID, 'Lowest1%AmbientValues' FROM sampled JOIN ambient USING (CharID) WHERE x < xs[(n + 99) // 100]
  UNION SELECT ResultID, 'Highest99%AmbientValues' FROM sampled JOIN ambient USING (CharID) WHERE x > xs[(99 * n + 99) // 100]
  UNION SELECT ResultID, 'Lowest5%AmbientValues' FROM sampled JOIN ambient USING (CharID) WHERE x < xs[(5 * n + 99) // 100]
  UNION SELECT ResultID, 'Highest95%AmbientValues' FROM sampled JOIN ambient USING (CharID) WHERE x > xs[(95 * n + 99) // 100]
  UNION SELECT ResultID, 'ViolatesWQStandard' FROM sampled s JOIN wq_standards w ON w.CharID = s.CharID AND lower(w.Unit) = lower(s.Unit)
  WHERE x < ProtectiveMin OR x > ProtectiveMax
  UNION SELECT ResultID, 'ViolatesLessProtectiveWQStandard' FROM sampled s JOIN wq_standards w ON w.CharID = s.CharID AND lower(w.Unit) = lower(s.Unit)
  WHERE x < LessProtectiveMin OR x > LessProtectiveMax
),
known AS (
  SELECT ResultID, AnomalyType, count(*) AS n FROM anomalies GROUP BY ALL
)
SELECT coalesce(k.ResultID, d.ResultID) AS ResultID, coalesce(k.AnomalyType, d.AnomalyType) AS AnomalyType,
       CASE WHEN k.ResultID IS NULL THEN 'new' WHEN d.ResultID IS NOT NULL THEN 'kept'
            WHEN k.AnomalyType IN ('Lowest5%SubmValues', 'Highest95%SubmValues', 'Lowest10%SubmValues', 'Highest90%SubmValues',
                                   'Lowest5%SubmStnValues', 'Highest95%SubmStnValues', 'Lowest1%AmbientValues', 'Highest99%AmbientValues',
                                   'Lowest5%AmbientValues', 'Highest95%AmbientValues', 'ViolatesWQStandard',
                                   'ViolatesLessProtectiveWQStandard') THEN 'withdrawn'
            ELSE 'other' END AS status, coalesce(k.n, 0) AS stored_flags
FROM known k FULL JOIN detected d ON d.ResultID = k.ResultID AND d.AnomalyType = k.AnomalyType
