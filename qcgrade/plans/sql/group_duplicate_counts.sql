-- group_duplicate_counts: appended to the common grading expressions.
SELECT d.ActGrpID, d.CharID, d.SubID, d.dup_count, d.nondup_count, s.sub_dup_count
FROM group_dups d FULL JOIN sub_dups s ON s.SubID IS NOT DISTINCT FROM d.SubID AND s.CharID = d.CharID
