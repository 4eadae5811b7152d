-- reconcile_counts: appended to the common grading expressions.
SELECT i.rows_in, o.rows_out,
       CASE WHEN o.rows_out = 0 THEN NULL ELSE 100.0 * i.rows_in / o.rows_out END AS pct_successful
FROM (SELECT count(*) AS rows_in FROM pending) i, (SELECT count(*) AS rows_out FROM review) o
