-- group_grade_mix: appended to the common grading expressions.
SELECT ActGrpID, CharID, qc_count, count_a, count_b, count_c, count_e,
       count_a / qc_count AS share_a, count_b / qc_count AS share_b,
       count_c / qc_count AS share_c, count_e / qc_count AS share_e
FROM group_mix
