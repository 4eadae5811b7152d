-- under_covered_groups: appended to the common grading expressions.
SELECT p.ActGrpID, p.CharID, p.SubID, g.group_grade, p.dup_count, p.nondup_count
FROM profile p JOIN grades g ON g.ActGrpID = p.ActGrpID AND g.CharID = p.CharID AND g.SubID IS NOT DISTINCT FROM p.SubID
WHERE g.group_grade LIKE 'QC %'
