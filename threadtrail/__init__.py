"""Spark jobs that show which forum conversations lead people from one community to another."""

__version__ = "0.2.0"
