"""Structured Streaming jobs: cleaning, rollups, airport-hour totals, request answers, landing ingest.

Every job reads a streaming DataFrame, keeps its progress in a checkpoint folder
and writes each micro-batch with ``foreachBatch`` so that a batch replayed after
a stop replaces its own output instead of adding to it.
"""
