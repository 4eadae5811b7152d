-- fallback_graded_groups: appended to the common grading expressions.
SELECT p.ActGrpID, p.CharID, p.SubID, g.group_grade, p.qc_count, p.sub_dup_count,
       p.sub_qc_count, p.sub_share_a, p.sub_share_b
FROM profile p JOIN grades g ON g.ActGrpID = p.ActGrpID AND g.CharID = p.CharID AND g.SubID IS NOT DISTINCT FROM p.SubID
WHERE g.group_grade IS NOT NULL AND g.group_grade NOT LIKE 'QC %'
  AND p.share_a = 0 AND p.share_b = 0 AND p.share_c = 0
