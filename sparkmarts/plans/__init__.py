"""Batch jobs: their inputs, output tables, and rerun and recovery logic."""
