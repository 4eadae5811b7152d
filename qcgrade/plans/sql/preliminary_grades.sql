-- preliminary_grades: appended to the common grading expressions.
SELECT ResultID, ActivityID, CharID, SubID, ActivityType, StartDateTime, Result, RsltQual,
       StoretQual, Unit, QCorigDQL, AgencyPREC, prelim_DQL
FROM preliminary
