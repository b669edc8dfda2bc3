"""Batch jobs that load, store and publish data. Each is idempotent and safe to restart."""
