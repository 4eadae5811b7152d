-- repeated_memberships: appended to the common grading expressions.
SELECT ActivityID, ActGrpID, count(*) AS copies FROM activity_groups
GROUP BY ActivityID, ActGrpID HAVING count(*) >= 2
