-- enrich_results: appended to the common grading expressions.
SELECT ResultID, ActivityID, CharID, SubID, ActivityType, StartDateTime, AgencyPREC, ActGrpID FROM members
