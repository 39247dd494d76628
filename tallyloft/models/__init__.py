"""Predictive models and segments, trained and scored on Spark."""
