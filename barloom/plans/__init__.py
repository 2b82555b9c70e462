"""Batch jobs that move bars through the raw, middle and gold layers."""
