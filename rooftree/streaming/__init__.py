"""Streaming jobs that update tables incrementally, reading each incoming file once.

Every `follow_*` function processes the available files and returns. The next call resumes from its
checkpoint in the lake, whether the previous run completed or was interrupted.

No stream uses a watermark, because late rows must never be dropped. Per-page and per-property
state is therefore kept in lake tables rather than the state store, where it would grow without
bound.
"""
