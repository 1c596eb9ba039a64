"""Batch jobs: each chains operators and publishes its outputs to a workspace as one release."""
