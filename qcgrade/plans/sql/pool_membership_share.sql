-- pool_membership_share: appended to the common grading expressions.
SELECT CharID, count(*) AS memberships,
       count(*) FILTER (WHERE ActGrpID = 'XXXX') AS pool,
       count(*) FILTER (WHERE ActGrpID = 'XXXX') / count(*) AS pool_share,
       count(DISTINCT CASE WHEN ActGrpID = 'XXXX' THEN coalesce(SubID, chr(0) || 'null') END) AS pool_submissions
FROM members GROUP BY CharID
