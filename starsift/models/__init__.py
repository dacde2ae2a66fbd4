"""Fitted models in the compact form that tasks evaluate on Arrow batches."""
