"""Repair the role order of conversations at minimum cost and render them for training."""

from starcast.llm.chat.formatting import format_chats
from starcast.llm.chat.rendering import ChatTemplate
from starcast.llm.chat.repair import TurnRules

__all__ = ["ChatTemplate", "TurnRules", "format_chats"]
