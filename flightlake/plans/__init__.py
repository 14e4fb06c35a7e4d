"""Data lake layer definitions, table loads and pipeline orchestration."""
