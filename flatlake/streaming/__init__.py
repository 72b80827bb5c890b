"""Structured Streaming jobs that incrementally maintain a stored result.

No job uses a watermark, because sales can be published years late and must not be dropped. Input may arrive out
of order, and micro-batches are idempotent, so a job can resume from its checkpoint after any interruption.
"""
