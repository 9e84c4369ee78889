"""Structured Streaming jobs that keep labels, per-month counts and scores up
to date as performance and origination files arrive."""
