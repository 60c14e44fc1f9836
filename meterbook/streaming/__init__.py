"""Structured Streaming jobs that keep ledgers, changelogs and alerts up to date between refreshes."""
