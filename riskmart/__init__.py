"""Credit-risk feature marts, default models, evaluation and scoring on Apache Spark."""

__version__ = "0.1.0"
