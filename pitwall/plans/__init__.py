"""Batch jobs: landing, cleaning, fact tables, warehouse loads and incremental deliveries."""
