"""Batch jobs and ready-made report plans over a folder of input tables."""
