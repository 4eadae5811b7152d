-- membership_counts: appended to the common grading expressions.
SELECT ResultID, k FROM kcount
