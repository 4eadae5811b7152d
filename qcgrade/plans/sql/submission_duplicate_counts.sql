-- submission_duplicate_counts: appended to the common grading expressions.
SELECT SubID, CharID, sub_dup_count FROM sub_dups
