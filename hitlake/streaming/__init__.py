"""Structured Streaming jobs over live log lines and requests.

Each job takes a streaming DataFrame and a ``root`` folder, stores its table in ``root/table`` and its checkpoint in
``root/checkpoint``, and returns the running query. Restarted with the same ``root``, it resumes from the checkpoint
without losing or duplicating data.

By default there is no watermark, so late rows are never dropped and state is kept on disk indefinitely. Jobs whose
state grows with traffic accept a ``lateness`` threshold, such as ``"3 days"``, after which state may be evicted.
"""
