-- candidate_grades: appended to the common grading expressions.
SELECT DISTINCT g.ResultID, g.prelim AS candidate,
       CASE WHEN p.AgencyPREC IS NOT NULL AND p.AgencyPREC <> '' THEN 'own'
            WHEN EXISTS (SELECT 1 FROM spread s WHERE s.ResultID = g.ResultID) THEN 'spread'
            ELSE 'group' END AS source
FROM grade_rows g JOIN pending p ON p.ResultID = g.ResultID
