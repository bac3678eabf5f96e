"""Structured Streaming jobs over the receipt, lead and proposal feeds.

Each job reads a folder (or glob) of Parquet feed files with the declared schema and
keeps its progress in a checkpoint under the shared work folder, so a stopped job resumes
where it left off. Results are written to tables that a replayed micro-batch leaves
unchanged.
"""

from ledgerline.streaming.feeds import (
    lead_stream_hourly_counts, policy_link_upsert, receipt_stream_dedup, receipt_stream_latest,
    start_lead_hourly_counts, start_policy_link_upsert, start_receipt_dedup, start_receipt_latest,
)

__all__ = [
    "lead_stream_hourly_counts", "policy_link_upsert", "receipt_stream_dedup",
    "receipt_stream_latest", "start_lead_hourly_counts", "start_policy_link_upsert", "start_receipt_dedup",
    "start_receipt_latest",
]
