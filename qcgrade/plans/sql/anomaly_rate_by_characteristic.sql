-- anomaly_rate_by_characteristic: appended to the common grading expressions.
SELECT CharID, count(*) AS results,
       count(*) FILTER (WHERE greatest(anom_sub_95, anom_amb_99, anom_amb_95, anom_WQS, anom_BelowLOQ) > 0) AS flagged,
       count(*) FILTER (WHERE final_DQL = 'Anom') AS reviewed,
       100.0 * count(*) FILTER (WHERE final_DQL = 'Anom') / count(*) AS review_pct
FROM review GROUP BY CharID
