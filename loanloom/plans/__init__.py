"""Execution planning: size checks, shared storage, range partitioning and job stages."""
