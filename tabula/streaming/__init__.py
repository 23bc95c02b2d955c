"""Structured Streaming versions of the incremental jobs.

Each job reads new Parquet files from a folder as they arrive, keeps its
progress in a checkpoint folder (so a stopped job resumes where it left
off) and writes results that a batch reader turns into the final table.
"""

from tabula.streaming.common import read_stream

__all__ = ["read_stream"]
