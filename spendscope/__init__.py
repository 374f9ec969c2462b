"""spendscope: find and explain unusual cloud spend with Spark.

The library turns billed line items and raw vendor exports into clean
service-day series, scores them with rule-based, isolation-forest and seasonal
forecast detectors, attributes each spike to the services behind it, and
produces alerts, evaluation metrics and spend reports, all as Spark jobs.
"""
