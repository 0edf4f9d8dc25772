"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections one by one gives other tokens than encoding the document,
because tokens may span a boundary.  Here the whole text is encoded once; the
text span of every token is then matched with the sections, and an explicit
rule says which section gets a token that crosses a boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatspell.llm.byte_pairs import encode, ranks_path, token_bytes
from heatspell.sources.tables import read_table

RULES = ("start", "end", "most")


def section_starts(text: bytes, separator: bytes) -> np.ndarray:
    """Byte offsets at which sections begin; a separator closes the section before it."""
    starts, at = [0], text.find(separator)
    while at >= 0:
        starts.append(at + len(separator))
        at = text.find(separator, at + len(separator))
    if len(starts) > 1 and starts[-1] == len(text):
        starts.pop()
    return np.array(starts, np.int64)


def tokens_by_section(sizes: np.ndarray, starts: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens given to each section, and those among them that cross a boundary.

    ``sizes`` are the bytes of successive tokens.  Rule "start" gives a token
    to the section of its first byte, "end" to that of its last byte, and
    "most" to the section with most of its bytes, the earliest if tied.
    """
    ends = np.cumsum(sizes)
    begins = ends - sizes
    first = np.searchsorted(starts, begins, side="right") - 1
    last = np.searchsorted(starts, ends - 1, side="right") - 1
    crossing = first != last
    owner = {"start": first, "end": last, "most": first.copy()}[rule]
    if rule == "most":
        bounds = np.append(starts, ends[-1] if len(ends) else 0)
        for t in np.flatnonzero(crossing):
            inside = np.arange(first[t], last[t] + 1)
            shares = np.minimum(bounds[inside + 1], ends[t]) - np.maximum(bounds[inside], begins[t])
            owner[t] = inside[np.argmax(shares)]
    n = len(starts)
    return np.bincount(owner, minlength=n), np.bincount(owner[crossing], minlength=n)


def count_section_tokens(
    docs: DataFrame,
    separator: str = "\n",
    rule: str = "start",
    ranks: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per section of every document: section (from 0), n_bytes, n_tokens and n_crossing.

    The n_tokens of a document add up to the tokens of its whole text.
    Null and empty texts have one section without tokens; repeated rows are
    counted each; null ids are kept; other columns are ignored; no rows give
    no rows.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    if not separator:
        raise ValueError("the separator is empty")
    path, cut = ranks_path(ranks), separator.encode()

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            columns: list[list[np.ndarray]] = [[], [], [], [], []]
            for row, value in enumerate(part.column(1)):
                text = value.as_py() or ""
                data = text.encode()
                starts = section_starts(data, cut)
                tokens, crossing = tokens_by_section(token_bytes(path)[encode(path, text)], starts, rule)
                sizes = np.diff(np.append(starts, len(data)))
                section = np.arange(len(starts))
                for column, values in zip(columns, [np.full_like(section, row), section, sizes, tokens, crossing]):
                    column.append(values)
            source, section, *counts = [np.concatenate([np.empty(0, np.int64), *c]).astype(np.int64) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(source)), pa.array(section.astype(np.int32)), *map(pa.array, counts)],
                names=[id_column, "section", "n_bytes", "n_tokens", "n_crossing"],
            )

    named = docs.select(F.col(id_column), F.col(text_column).alias("text"))
    schema = T.StructType(
        [named.schema[0], T.StructField("section", T.IntegerType())]
        + [T.StructField(c, T.LongType()) for c in ["n_bytes", "n_tokens", "n_crossing"]]
    )
    return named.mapInArrow(batches, schema)


def document_line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, each document encoded as a whole."""
    return count_section_tokens(read_table(spark, tables_dir, "documents"))
