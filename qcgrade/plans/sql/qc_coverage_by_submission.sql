-- qc_coverage_by_submission: appended to the common grading expressions.
SELECT SubID, CharID, duplicates, others, untyped,
       CASE WHEN others = 0 THEN NULL ELSE 100.0 * duplicates / others END AS coverage_pct,
       10 * duplicates >= others AS meets_target
FROM (SELECT SubID, CharID,
             count(*) FILTER (WHERE ActivityType IN ('QFQMR', 'QLQD')) AS duplicates,
             count(*) FILTER (WHERE ActivityType IS NOT NULL AND ActivityType NOT IN ('QFQMR', 'QLQD')) AS others,
             count(*) FILTER (WHERE ActivityType IS NULL) AS untyped
      FROM res_act GROUP BY SubID, CharID)
