"""Structured Streaming jobs that process incoming files.

Cards and pages can arrive arbitrarily late, so no job sets a watermark. Each job writes one table
batch per micro-batch, keyed by batch ID, which makes replays idempotent.
"""
