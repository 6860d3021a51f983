"""tierwise: loyalty-programme engagement scoring and tiering on Spark.

Members are scored per subject by their share of the subject's weighted
activity, clustered with a repeatable k-means, tiered low, medium or high,
and published as CSV files, database rows and a totals line. See
:mod:`tierwise.jobs` for the named jobs and
:class:`tierwise.plans.engagement.ScoringRun` for the DataFrame-level API.
"""
