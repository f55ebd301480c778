"""Structured Streaming jobs: loading files as they land, and views kept current from chat rows."""

from phonelake.streaming.chats import (
    ChatBatchLoader,
    daily_counts_result,
    inbox_result,
    start_chat_ingest,
    start_daily_counts,
    start_inbox,
)
from phonelake.streaming.folder import start_folder_ingest

__all__ = [
    "ChatBatchLoader",
    "start_chat_ingest",
    "start_folder_ingest",
    "start_inbox",
    "start_daily_counts",
    "inbox_result",
    "daily_counts_result",
]
