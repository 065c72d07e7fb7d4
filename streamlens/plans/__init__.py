"""Whole queries and jobs: each takes a session and the folder of input tables.

- :mod:`streamlens.plans.sensor_tables`: sensor readings over a landed feed.
- :mod:`streamlens.plans.log_tables`: app-log cleaning over a landed feed.
- :mod:`streamlens.plans.word_tables`: text scans and word counts.
- :mod:`streamlens.plans.stream_jobs`: the streaming jobs, replayed from a
  landed feed.
"""
