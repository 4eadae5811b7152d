-- pending_results: appended to the common grading expressions.
SELECT ResultID, ActivityID, CharID, Result, AgencyPREC, RsltStatus FROM pending
