"""Experiment domain logic shared by all jobs: runs, sensors, sheet blocks and labels."""
