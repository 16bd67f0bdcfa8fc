"""Click prediction on PySpark: log preparation, features, training, scoring and evaluation."""

__version__ = "0.1.0"
