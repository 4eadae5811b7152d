-- repeated_result_entries: appended to the common grading expressions.
SELECT ActivityID, CharID, Result, Unit, count(*) AS copies, list_sort(list(ResultID)) AS result_ids
FROM results WHERE ActivityID IS NOT NULL AND CharID IS NOT NULL AND Result IS NOT NULL
GROUP BY ActivityID, CharID, Result, Unit HAVING count(*) >= 2
