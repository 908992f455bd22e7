"""Fraud analytics queries that complement the daily report."""
