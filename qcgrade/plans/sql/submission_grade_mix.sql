-- submission_grade_mix: appended to the common grading expressions.
SELECT SubID, CharID, sub_qc_count, sub_count_a, sub_count_b, sub_count_c, sub_count_e,
       sub_count_a / sub_qc_count AS sub_share_a, sub_count_b / sub_qc_count AS sub_share_b,
       sub_count_c / sub_qc_count AS sub_share_c, sub_count_e / sub_qc_count AS sub_share_e
FROM sub_mix
