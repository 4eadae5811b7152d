-- review_queue: appended to the common grading expressions.
SELECT r.ResultID, r.CharID, p.SubID, r.prelim_DQL,
       coalesce(r.prelim_DQL > 'H', false) AS by_marker,
       coalesce(r.prelim_DQL < 'C', false) AND r.anom_amb_99 > 0 AS by_ambient_99,
       coalesce(r.prelim_DQL < 'C', false) AND r.anom_WQS > 0 AS by_wqs,
       coalesce(r.prelim_DQL < 'C', false) AND r.anom_sub_95 > 0 AND r.anom_amb_95 > 0 AS by_submission_ambient_95
FROM review r JOIN preliminary p ON p.ResultID = r.ResultID
WHERE r.final_DQL = 'Anom'
