"""Filter low-quality documents using two fixed rules and a decision list learned from labelled documents."""

from starcast.llm.quality.decision_list import DecisionList
from starcast.llm.quality.rules import judge_quality, keep_good, learn_quality_rules

__all__ = ["DecisionList", "judge_quality", "keep_good", "learn_quality_rules"]
