"""Reusable DataFrame operators: consecutive ids, in-file deduplication, key resolution."""

from phonelake.operators.dedupe import first_of_repeats
from phonelake.operators.keys import with_consecutive_ids
from phonelake.operators.resolve import resolve_keys

__all__ = ["with_consecutive_ids", "first_of_repeats", "resolve_keys"]
