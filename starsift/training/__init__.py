"""Distributed fitting and tuning of the five classifiers."""
