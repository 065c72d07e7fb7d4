"""Structured Streaming pieces.

- :mod:`streamlens.streaming.replay`: replay a landed feed as a file stream,
  each record once, in arrival order.
- :mod:`streamlens.streaming.keyed_state`: per-sensor results that
  go on from the last micro-batch (rolling reduce, count windows).
- :mod:`streamlens.streaming.progress`: records that a stream delivers again.
- :mod:`streamlens.streaming.window_minima`: the sliding minimum with a watermark
  for each reading, its minima in Spark's state store.
"""
