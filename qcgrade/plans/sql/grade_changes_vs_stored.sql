-- grade_changes_vs_stored: appended to the common grading expressions.
SELECT r.ResultID, r.CharID, p.StoredDQL AS stored_DQL, r.final_DQL
FROM review r JOIN preliminary p ON p.ResultID = r.ResultID
WHERE r.final_DQL IS DISTINCT FROM p.StoredDQL
