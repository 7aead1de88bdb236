"""Statistical and machine learning models, fitted and applied on Spark."""
