-- precision_grades_by_qc_type: appended to the common grading expressions.
SELECT ActivityType, AgencyPREC, count(*) AS n
FROM res_act
WHERE ActivityType IS NOT NULL AND ActivityType NOT IN ('FM', 'FMC', 'FMDL', 'LSR')
GROUP BY ActivityType, AgencyPREC
