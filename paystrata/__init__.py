"""Payment analytics on Spark: data cleaning, user feature engineering, segmentation and reporting."""

__version__ = "0.1.0"
