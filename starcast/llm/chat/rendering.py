"""Render a repaired conversation as a single string."""

from collections.abc import Sequence
from dataclasses import dataclass

from starcast.llm.chat.repair import START_STATE, RepairStep

_ZERO_WIDTH_SPACE = "\u200b"


@dataclass(frozen=True)
class ChatTemplate:
    """The format used to render messages. Defaults to ChatML.

    Attributes:
        opening: the message prefix, with a ``{role}`` placeholder.
        ending: the message suffix.
        joiner: the separator between merged turns.
        markers: control strings that must not appear in a turn's text. They are escaped with a zero-width space.
        trained_role: the role whose messages the model is trained on.
    """

    opening: str = "<|im_start|>{role}\n"
    ending: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    markers: Sequence[str] = ("<|im_start|>", "<|im_end|>")
    trained_role: str = "assistant"

    def render(
        self,
        texts: Sequence[str | None],
        steps: Sequence[RepairStep],
        closing_roles: Sequence[str] | None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text and the code point spans to train on. Spans exclude inserted turns.

        If the first turn is merged, its message is assumed to be open already. The last message is left open if
        ``closing_roles`` is None. Otherwise it is closed and followed by an empty turn for each of those roles.
        """
        fragments, role = [], START_STATE
        for text, step in zip(texts, steps):
            if step.merged:
                fragments.append((self.joiner, step.role))
            else:
                fragments += [
                    *self._between(role, step.inserted),
                    (self.opening.format(role=step.role), None),
                ]
            role = step.role
            fragments.append((self._defused(text or ""), role))
        if closing_roles is not None:
            fragments += self._between(role, closing_roles)

        spans, offset = [], 0
        for fragment, fragment_role in fragments:
            if fragment and fragment_role == self.trained_role:
                start = spans.pop()[0] if spans and spans[-1][1] == offset else offset
                spans.append((start, offset + len(fragment)))
            offset += len(fragment)
        return "".join(fragment for fragment, _ in fragments), spans

    def _between(
        self, open_role: str, inserted_roles: Sequence[str]
    ) -> list[tuple[str, str | None]]:
        ending = [] if open_role == START_STATE else [(self.ending, open_role)]
        return ending + [
            (self.opening.format(role=role) + self.ending, None)
            for role in inserted_roles
        ]

    def _defused(self, text: str) -> str:
        for marker in self.markers:
            text = text.replace(marker, marker[0] + _ZERO_WIDTH_SPACE + marker[1:])
        return text
