-- anomaly_counts: appended to the common grading expressions.
SELECT ResultID, anom_sub_95, anom_amb_99, anom_amb_95, anom_WQS, anom_BelowLOQ FROM anom_sum
