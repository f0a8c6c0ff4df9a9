"""Executor-side repeat detection: window anchoring and per-shard suffix sorting."""
