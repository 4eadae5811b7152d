-- multi_group_results: appended to the common grading expressions.
SELECT m.ResultID, k.k, count(DISTINCT m.ActGrpID) AS n_groups,
       list_sort(list(DISTINCT m.ActGrpID)) AS groups, r.prelim_DQL
FROM members m JOIN kcount k ON k.ResultID = m.ResultID JOIN resolved r ON r.ResultID = m.ResultID
WHERE k.k > 1
GROUP BY m.ResultID, k.k, r.prelim_DQL
