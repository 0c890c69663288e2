"""Prepare text corpora for language model training.

Document operators take a DataFrame with ``doc_id`` and ``text`` and follow these conventions:

- Null text is treated as empty, and text is always processed in full, regardless of length.
- Every row is a document, even if its id is null or duplicated. Documents are ordered by id (nulls
  last), then by text; among identical rows, one is treated as the first.
- Other columns pass through, but any with the same name as an output column are overwritten.
- Empty input produces an empty result with the usual schema.
"""

from curbline.llm.bpe import Tokenizer
from curbline.llm.chat import format_chats, parse_chats
from curbline.llm.decontamination import drop_contaminated, find_contamination
from curbline.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from curbline.llm.jaccard import drop_near_copies, jaccard_join
from curbline.llm.quality import fit_quality, score_quality
from curbline.llm.sharding import assign_shards, write_shards
from curbline.llm.suffix_dedup import remove_repeats
from curbline.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from curbline.llm.url_filter import UrlRule, fit_url_model, judge_urls

__all__ = [
    "Tokenizer",
    "UrlRule",
    "assign_shards",
    "drop_contaminated",
    "drop_exact_copies",
    "drop_near_copies",
    "drop_toxic",
    "find_contamination",
    "fit_quality",
    "fit_toxicity",
    "fit_url_model",
    "format_chats",
    "jaccard_join",
    "judge_urls",
    "mark_exact_copies",
    "parse_chats",
    "remove_repeats",
    "score_quality",
    "score_toxicity",
    "write_shards",
]
