"""Near-duplicate detection using the probability Jaccard similarity of weighted word shingles."""

from starcast.llm.near_dedup.classes import drop_near_copies, near_copy_classes
from starcast.llm.near_dedup.signatures import NearDedupSettings

__all__ = ["NearDedupSettings", "drop_near_copies", "near_copy_classes"]
