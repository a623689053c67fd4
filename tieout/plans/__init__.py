"""Batch jobs that read sources, apply the operators and write tables."""
