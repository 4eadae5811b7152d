-- qc_missing_grades: appended to the common grading expressions.
SELECT ActGrpID, CharID, count(*) AS qc_count,
       count(*) FILTER (WHERE AgencyPREC IS NULL) AS null_grades,
       count(*) FILTER (WHERE AgencyPREC = '') AS blank_grades
FROM qc GROUP BY ActGrpID, CharID
HAVING count(*) FILTER (WHERE AgencyPREC IS NULL OR AgencyPREC = '') > 0
