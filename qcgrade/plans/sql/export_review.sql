-- export_review: appended to the common grading expressions.
SELECT * FROM review
