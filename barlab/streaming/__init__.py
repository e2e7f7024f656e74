"""Structured Streaming jobs: closed bars from the trade feed, incremental features,
streaming scores and the live error ledger.

Every job reads a folder of landed files as a stream, keeps its progress in a checkpoint
folder, and writes each micro-batch idempotently (one output folder per batch id, replaced
on replay), so a restart after a stop neither loses nor repeats rows.
"""
