"""Batch jobs that read sources, run plans and persist the output to a warehouse directory."""
