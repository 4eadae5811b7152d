-- hidden_anomaly_results: appended to the common grading expressions.
SELECT c.ResultID,
       count(*) FILTER (WHERE c.code IN ('ambient_99', 'ambient_95', 'submit_95', 'ViolateWQS')) AS known_flags,
       count(*) FILTER (WHERE c.code IS NULL) AS unknown_flags,
       any_value(r.final_DQL) AS final_DQL
FROM classified c JOIN review r ON r.ResultID = c.ResultID
GROUP BY c.ResultID
HAVING count(*) FILTER (WHERE c.code IN ('ambient_99', 'ambient_95', 'submit_95', 'ViolateWQS')) > 0
   AND count(*) FILTER (WHERE c.code IS NULL) > 0
