"""Batch jobs that read inputs and log or write results. The CLI is a thin wrapper around these."""
