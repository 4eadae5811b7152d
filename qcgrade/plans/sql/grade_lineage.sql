-- grade_lineage: appended to the common grading expressions.
SELECT r.ResultID, k.k, c.source, c.n_candidates, r.prelim_DQL, r.final_DQL
FROM review r
JOIN kcount k ON k.ResultID = r.ResultID
JOIN (SELECT g.ResultID, count(DISTINCT coalesce(g.prelim, chr(0) || 'null')) AS n_candidates,
             CASE WHEN bool_or(p.AgencyPREC IS NOT NULL AND p.AgencyPREC <> '') THEN 'own'
                  WHEN bool_or(s.ResultID IS NOT NULL) THEN 'spread' ELSE 'group' END AS source
      FROM grade_rows g JOIN pending p ON p.ResultID = g.ResultID
      LEFT JOIN (SELECT DISTINCT ResultID FROM spread) s ON s.ResultID = g.ResultID
      GROUP BY g.ResultID) c ON c.ResultID = r.ResultID
