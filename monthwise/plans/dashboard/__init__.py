"""Metrics for the jobs and markets dashboard, computed in batch for all funds or all viewers.

Unless overridden by ``start`` and ``end``, the date window is the range common to the three monthly
tables. It ends on the first of a month, so metrics that filter by exact date exclude that month's
month-end prices, while the correlation snapshot, which filters by month, includes them.
"""
