-- resolve_multi_group: appended to the common grading expressions.
SELECT p.ResultID, k.k, p.prelim_DQL AS grade
FROM resolved p JOIN kcount k ON k.ResultID = p.ResultID WHERE k.k > 1
