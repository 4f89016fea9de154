"""Customer-retention analytics on Spark: ingest subscriber extracts, clean and profile them,
train and compare churn classifiers, rank and explain risk, and produce retention plans and
dashboard feeds as DataFrame jobs."""

__version__ = "0.1.0"
