-- ungraded_results: appended to the common grading expressions.
SELECT r.ResultID, r.CharID, r.AgencyPREC, r.prelim_DQL, r.final_DQL, k.k
FROM review r LEFT JOIN kcount k ON k.ResultID = r.ResultID
WHERE r.final_DQL IS NULL OR r.final_DQL = ''
