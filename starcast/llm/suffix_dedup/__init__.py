"""Substring deduplication with suffix arrays: remove passages that also appear in an earlier document."""

from starcast.llm.suffix_dedup.repeats import (
    RepeatSizes,
    find_repeats,
    remove_repeats,
    spill_folder,
)

__all__ = ["RepeatSizes", "find_repeats", "remove_repeats", "spill_folder"]
