"""Churn, spend, clustering and uplift models, and their evaluation."""
