"""Language identification based on per-language sets of character n-grams."""

from starcast.llm.language.filters import LanguageFilter
from starcast.llm.language.identify import (
    UNDETERMINED,
    identify_language,
    learn_languages,
)

__all__ = ["UNDETERMINED", "LanguageFilter", "identify_language", "learn_languages"]
