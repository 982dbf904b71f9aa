"""Token counts of the sections of a text.

A whole text is encoded once. The character spans of its tokens are joined to
the intervals of its sections, so the counts of all sections add up to the
document's tokens, which encoding each section alone would not give. A token
that crosses a boundary goes to one section by an explicit rule: ``first`` (the
section of its first character) or ``most`` (the one that holds most of its
characters; a tie goes to the earlier one).
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.tokens import encoder

_LINE = re.compile(r"[^\n]*\n|[^\n]+\Z")


def line_ends(text: str) -> np.ndarray:
    """Ends of the lines of a text, line breaks included; an empty text is
    one empty line."""
    return np.array([m.end() for m in _LINE.finditer(text)] or [0], dtype=np.int64)


def attribute(spans: np.ndarray, ends: np.ndarray, rule: str = "first") -> np.ndarray:
    """Tokens per section, for token spans and the ends of sections that
    follow each other from position 0."""
    first = np.searchsorted(ends, spans[:, 0], side="right")
    first = np.minimum(first, len(ends) - 1)
    if rule == "most":
        last = np.minimum(np.searchsorted(ends, spans[:, 1], side="left"), len(ends) - 1)
        for k in np.flatnonzero(last > first):
            cuts = np.clip(np.r_[spans[k, 0], ends[first[k]:last[k]], spans[k, 1]], *spans[k])
            first[k] += int(np.argmax(np.diff(cuts)))
    elif rule != "first":
        raise ValueError(f"unknown rule {rule}")
    return np.bincount(first, minlength=len(ends))


def section_tokens(docs: DataFrame, definition: str, rule: str = "first", sections=line_ends) -> DataFrame:
    """doc_id, section (from 0), start, end (code points) and n_tokens for each
    section of each whole text. ``sections`` gives the ends of a text's
    sections; by default they are its lines. A null or empty text has one
    empty section without tokens; repeated rows come out repeated."""
    schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "section", "start", "end", "n_tokens")])

    def work(batches):
        code = encoder(definition, plain=True)
        for batch in batches:
            out = [[] for _ in schema]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ends = sections(text or "")
                counts = attribute(code.spans(text), ends, rule)
                for column, values in zip(out, (pa.array([doc_id] * len(ends), pa.int64()), np.arange(len(ends)),
                                                np.r_[0, ends[:-1]], ends, counts)):
                    column.append(pa.array(values, pa.int64()))
            if out[0]:
                yield pa.record_batch([pa.concat_arrays(column) for column in out], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
               .mapInArrow(work, "doc_id long, section long, start long, end long, n_tokens long")
