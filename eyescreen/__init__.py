"""Spark jobs for an eye-screening service: cohort statistics, photo and text features, models and case intake."""

__version__ = "0.2.0"
