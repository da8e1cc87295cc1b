"""Data sources: stored tables, text files, watched folders and replays."""
