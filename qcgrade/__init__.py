"""qcgrade: data quality grading of volunteer water-quality results on Spark.

The library turns four source tables (results, sampling activities, the
activity-to-group junction and anomaly flags) into a review table with one
preliminary and one final data quality level (DQL) per pending result.
Every step is a DataFrame-to-DataFrame function, so Catalyst plans the whole
run as one lazy query.
"""

from qcgrade.policy import GradingPolicy, DEFAULT_POLICY

__all__ = ["GradingPolicy", "DEFAULT_POLICY"]
