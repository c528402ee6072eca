"""Structured Streaming: exactly-once raw loads and live marts.

Every query checkpoints its progress and writes through idempotent sinks
(per-batch folders overwritten on replay, or partition-per-file raw
writes), so a stop and restart neither loses nor repeats a row.
"""
