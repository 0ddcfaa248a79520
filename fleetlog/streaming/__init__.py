"""Streaming and incremental jobs that keep per-flight tables current as
log lines and uploads arrive."""
