-- review_reason_tally: appended to the common grading expressions.
SELECT 'marker' AS reason, count(*) FILTER (WHERE prelim_DQL > 'H') AS n FROM review WHERE final_DQL = 'Anom'
UNION ALL SELECT 'ambient_99', count(*) FILTER (WHERE prelim_DQL < 'C' AND anom_amb_99 > 0) FROM review WHERE final_DQL = 'Anom'
UNION ALL SELECT 'wqs', count(*) FILTER (WHERE prelim_DQL < 'C' AND anom_WQS > 0) FROM review WHERE final_DQL = 'Anom'
UNION ALL SELECT 'submission_ambient_95', count(*) FILTER (WHERE prelim_DQL < 'C' AND anom_sub_95 > 0 AND anom_amb_95 > 0) FROM review WHERE final_DQL = 'Anom'
