"""Detect license notices in documents by aligning them with known license templates."""

from starcast.llm.licenses.scan import scan_licenses
from starcast.llm.licenses.templates import TEMPLATES, USAGES, Template

__all__ = ["TEMPLATES", "USAGES", "Template", "scan_licenses"]
