"""Data-quality reports on feeds, files and station names."""
