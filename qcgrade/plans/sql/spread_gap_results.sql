-- spread_gap_results: appended to the common grading expressions.
SELECT p.ResultID, p.StartDateTime, p.AgencyPREC, p.prelim_DQL
FROM preliminary p
WHERE p.ResultID IN (SELECT ResultID FROM mixed_copies)
  AND p.ResultID NOT IN (SELECT ResultID FROM spread)
