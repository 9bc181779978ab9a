"""A PySpark Data Vault warehouse and analytics library for question-and-answer sites."""

__version__ = "0.1.0"
