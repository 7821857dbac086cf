"""Streaming ingestion, training, scoring and monitoring.

Each function takes a stream and an output folder and returns a ``Feed``: a stream writer that can
start with any trigger, and a reader for its output. Tables are versioned by batch id, so a query
restarted on the same folder neither loses nor double-counts rows.
"""

from slopewise.streaming.feed import Feed
from slopewise.streaming.learning import keep_batch_model, keep_hourly_steps
from slopewise.streaming.loading import load_lines
from slopewise.streaming.per_group import keep_group_models
from slopewise.streaming.serving import score_arrivals, watch_hourly_loss

__all__ = [
    "Feed",
    "keep_batch_model",
    "keep_group_models",
    "keep_hourly_steps",
    "load_lines",
    "score_arrivals",
    "watch_hourly_loss",
]
