-- qc_validity: appended to the common grading expressions.
SELECT ActGrpID, CharID, pos AS position, ResultID, ActivityID, t AS StartDateTime, g AS AgencyPREC,
       latest_time, is_latest, applicable_after
FROM validity
