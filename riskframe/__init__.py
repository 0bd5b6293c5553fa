"""Life-insurance feature engineering and risk scoring on Apache Spark."""

__version__ = "0.1.0"
