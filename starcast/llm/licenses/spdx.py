"""Parse and evaluate ``SPDX-License-Identifier`` expressions, which may combine several licenses."""

import re
from collections.abc import Callable, Iterator

from starcast.llm.licenses.templates import USAGES

SPDX_TAG = "SPDX-License-Identifier:"

_NAME_PATTERN = r"[\w.+-]+"
_OPERAND_PATTERN = (
    rf"[( \t]*+{_NAME_PATTERN}(?:[ \t]+WITH[ \t]+{_NAME_PATTERN})?[) \t]*+"
)
_EXPRESSION_PATTERN = re.compile(
    rf"{SPDX_TAG}({_OPERAND_PATTERN}(?:(?:AND|OR)\b{_OPERAND_PATTERN})*)", re.IGNORECASE
)
_TOKEN_PATTERN = re.compile(
    rf"[()]|\bWITH[ \t]+{_NAME_PATTERN}|{_NAME_PATTERN}", re.IGNORECASE
)


def find_compound_expressions(text: str) -> Iterator[list[re.Match]]:
    """Yield the tokens (parentheses, operators, license names) of each AND/OR expression, omitting WITH exceptions."""
    for expression in _EXPRESSION_PATTERN.finditer(text):
        tokens = [
            token
            for token in _TOKEN_PATTERN.finditer(text, *expression.span(1))
            if len(token[0].split()) == 1
        ]
        if any(token[0].upper() in ("AND", "OR") for token in tokens):
            yield tokens


def evaluate_usage(tokens: list[re.Match], get_usage: Callable[[str], str]) -> str:
    """Return an expression's usage: AND takes the most restrictive operand, and OR the least restrictive."""
    # One entry per nesting level, holding the most restrictive usage rank so far for each OR alternative.
    stack = [[0]]

    def apply_and(usage_rank: int) -> None:
        stack[-1][-1] = max(stack[-1][-1], usage_rank)

    for symbol in [token[0] for token in tokens] + [")"] * len(tokens):
        if symbol == "(":
            stack.append([0])
        elif symbol == ")":
            if len(stack) > 1:
                apply_and(min(stack.pop()))
        elif symbol.upper() == "OR":
            stack[-1].append(0)
        elif symbol.upper() != "AND":
            apply_and(USAGES.index(get_usage(symbol)))
    return USAGES[min(stack[0])]
