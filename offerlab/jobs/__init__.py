"""Batch jobs that persist their results. Each takes its inputs and outputs as arguments and is safe to rerun."""
