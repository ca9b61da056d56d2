"""Readers: stored tables, raw feed lines, rate source and stream replays."""
