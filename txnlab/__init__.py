"""Profile, prepare and score wide, labelled transaction tables on Spark."""

__version__ = "0.1.0"
