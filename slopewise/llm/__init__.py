"""Operators that prepare text for training language models: filtering, deduplication, mixing and encoding.

Nothing else in the library depends on this subpackage.
"""

from slopewise.llm.bpe import decode, encode
from slopewise.llm.chat import format_conversations
from slopewise.llm.jaccard import drop_near_duplicates, jaccard_components
from slopewise.llm.licenses import read_catalog, scan_licenses
from slopewise.llm.lines import dedup_lines
from slopewise.llm.mixing import mix, plan_mix
from slopewise.llm.quality import ablations, apply_policy, keep_passing, quality_ledger
from slopewise.llm.search import quantized, top_k
from slopewise.llm.substrings import dedup_substrings
from slopewise.llm.urls import judge_urls, url_rules

__all__ = [
    "ablations",
    "apply_policy",
    "decode",
    "dedup_lines",
    "dedup_substrings",
    "drop_near_duplicates",
    "encode",
    "format_conversations",
    "jaccard_components",
    "judge_urls",
    "keep_passing",
    "mix",
    "plan_mix",
    "quality_ledger",
    "quantized",
    "read_catalog",
    "scan_licenses",
    "top_k",
    "url_rules",
]
