"""Streaming jobs that watch `input_dir` and incrementally update tables in a store.

A job processes all available input and returns its table; with `follow` it runs continuously
until stopped. Progress is checkpointed in the store, so a restart neither skips nor duplicates
input. Files must appear atomically, for example by being moved in from another folder. If
`input_dir` is a warehouse, a job reads only published rows.

There are no watermarks. Entries for a sale arrive up to a year apart and none may be dropped,
so state is retained indefinitely, in RocksDB rather than on the heap.
"""

from settlebook.streaming.alerts import track_settlement_alerts
from settlebook.streaming.extracts import ingest_extracts
from settlebook.streaming.file_status import track_file_status
from settlebook.streaming.sales import announce_sales, track_monthly_mdr

__all__ = [
    "announce_sales",
    "ingest_extracts",
    "track_file_status",
    "track_monthly_mdr",
    "track_settlement_alerts",
]
