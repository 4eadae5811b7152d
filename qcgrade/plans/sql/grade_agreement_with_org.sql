-- grade_agreement_with_org: appended to the common grading expressions.
SELECT QCorigDQL, final_DQL, count(*) AS n,
       coalesce(QCorigDQL = final_DQL, false) AS agrees
FROM review GROUP BY QCorigDQL, final_DQL
