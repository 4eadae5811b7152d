-- Grades a second time with the worst grade per time, the worst candidate and no hidden flags.
, worst AS (
  SELECT ActGrpID, CharID, t, max(g) AS g FROM validity GROUP BY ALL
),
described_spread AS (
  SELECT DISTINCT m.ResultID, w.g AS grade
  FROM mixed_copies m JOIN validity v USING (ActGrpID, CharID)
       JOIN worst w ON w.ActGrpID = v.ActGrpID AND w.CharID = v.CharID AND w.t IS NOT DISTINCT FROM v.t
  WHERE ((v.pos = 1 OR v.applicable_after IS NULL) AND m.StartDateTime <= v.t) OR m.StartDateTime > v.applicable_after
        OR (v.is_latest AND m.StartDateTime > v.t)
),
described_candidates AS (
  SELECT DISTINCT a.ResultID, CASE WHEN a.AgencyPREC <> '' THEN a.AgencyPREC
                                   WHEN s.ResultID IS NOT NULL THEN s.grade ELSE a.group_grade END AS grade
  FROM assigned a LEFT JOIN described_spread s USING (ResultID)
),
described_prelim AS (
  SELECT ResultID, CASE WHEN bool_and(grade IS NOT NULL)
                        THEN coalesce(max(CASE WHEN grade <> 'E' THEN grade END), 'E') END AS grade
  FROM described_candidates GROUP BY ResultID
),
known_flags AS (
  SELECT ResultID, bool_or(code IN ('ambient_99', 'ViolateWQS')) OR (bool_or(code = 'submit_95') AND bool_or(code = 'ambient_95')) AS anomalous
  FROM classified WHERE code IS NOT NULL GROUP BY ResultID
),
described AS (
  SELECT p.ResultID, CASE WHEN p.grade > 'H' OR (p.grade < 'C' AND f.anomalous) THEN 'Anom' ELSE p.grade END AS documented_DQL
  FROM described_prelim p LEFT JOIN known_flags f USING (ResultID)
)
SELECT r.ResultID, r.final_DQL AS code_DQL, d.documented_DQL, r.final_DQL IS DISTINCT FROM d.documented_DQL AS changed
FROM review r JOIN described d USING (ResultID)
