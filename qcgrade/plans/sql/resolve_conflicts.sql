-- resolve_conflicts: appended to the common grading expressions.
SELECT ResultID, prelim_DQL FROM resolved
