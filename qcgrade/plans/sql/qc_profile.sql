-- qc_profile: appended to the common grading expressions.
SELECT ActGrpID, CharID, SubID, dup_count, nondup_count, sub_dup_count, qc_count,
       share_a, share_b, share_c, share_e, sub_qc_count, sub_share_a, sub_share_b, sub_share_c, sub_share_e
FROM profile
