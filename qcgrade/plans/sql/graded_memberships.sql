-- graded_memberships: appended to the common grading expressions.
SELECT m.ResultID, m.ActGrpID, m.CharID, m.SubID, m.ActivityID, r.final_DQL
FROM members m LEFT JOIN review r ON r.ResultID = m.ResultID
