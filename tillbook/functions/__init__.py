"""Shared column expressions that define the business logic used by all jobs."""
