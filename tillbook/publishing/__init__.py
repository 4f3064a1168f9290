"""Reconciliation and atomic publication of the six reports."""
