"""Batch jobs that write to a store. Each run is one transaction, so any job can be safely interrupted and rerun."""
