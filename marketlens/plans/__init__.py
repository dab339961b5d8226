"""Pipelines over stored layers and the jobs that read the landed tables."""
