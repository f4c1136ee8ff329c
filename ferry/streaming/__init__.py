"""Structured Streaming jobs: continuous export, load and audit of tables arriving as files.

Every job keeps its progress in a checkpoint folder and writes each micro-batch's output under its
batch id with overwrite semantics, so a batch replayed after a restart replaces its own earlier
output instead of adding to it.
"""
