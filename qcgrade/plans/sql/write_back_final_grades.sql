-- write_back_final_grades: appended to the common grading expressions.
SELECT s.ResultID, s.RsltStatus, s.StoredDQL AS old_StoredDQL,
       CASE WHEN r.final_DQL IN ('A', 'B', 'C', 'E') THEN r.final_DQL ELSE s.StoredDQL END AS new_StoredDQL,
       coalesce(r.final_DQL IN ('A', 'B', 'C', 'E'), false) AS updated
FROM results s LEFT JOIN review r ON r.ResultID = s.ResultID
