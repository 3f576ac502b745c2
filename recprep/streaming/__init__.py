"""Structured Streaming versions of the cleaning and feature jobs.

Each job reads an append-only folder of raw files, keeps its progress and
state in a checkpoint folder on shared storage, and writes idempotently per
micro-batch, so a stopped job restarted on the same checkpoint neither
loses nor doubles rows.
"""
