"""Structured Streaming forms of the scoring and scene jobs.

Events arrive unordered. Stateful operators keyed by (model, member) or by
member buffer rows in RocksDB-backed state and release them in `(ts, seq)`
order once the event-time watermark has passed them; the watermark delay is
the lateness the job tolerates. Rows arriving behind what a key already
released are flagged late, counted and left out.
"""
