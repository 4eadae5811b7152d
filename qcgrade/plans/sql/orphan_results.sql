-- orphan_results: appended to the common grading expressions.
SELECT p.ResultID, p.ActivityID, p.CharID,
       (SELECT CASE WHEN count(*) = 1 THEN min(a.ActivityID) END FROM activities a
        WHERE lower(regexp_replace(a.ActivityID, '^\s+|\s+$', '', 'g'))
            = lower(regexp_replace(p.ActivityID, '^\s+|\s+$', '', 'g'))) AS near_match
FROM pending p
WHERE p.ActivityID IS NULL OR NOT EXISTS (SELECT 1 FROM activities a WHERE a.ActivityID = p.ActivityID)
