"""Extract the main text of web pages after removing the template content repeated across each site's pages."""

from starcast.llm.html_text.site_templates import (
    Recurrence,
    count_subtrees,
    extract_main_text,
    find_templates,
)

__all__ = ["Recurrence", "count_subtrees", "extract_main_text", "find_templates"]
