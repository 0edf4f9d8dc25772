"""Main text of web pages, by a linear-chain conditional random field over leaf blocks.

Each block of text is described by the elements around it and by its own
text.  The model weighs these marks together with the label of the block
before, so that a short line between two paragraphs counts as text while the
same line in a menu doesn't.  It is trained on labelled pages and decoded by
the Viterbi algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatspell.llm.html_blocks import Block, leaf_blocks
from heatspell.llm.page_examples import labelled_pages
from heatspell.sources.tables import read_table


def block_marks(block: Block) -> list[str]:
    """What the model sees of a block."""
    words = block.text.count(" ") + 1
    size = "few" if words < 5 else "line" if words < 15 else "long"
    linked = 2 * block.links >= len(block.text)
    marks = ["any", *block.path, f"words:{size}", f"linked:{linked}"]
    if "©" in block.text:
        marks.append("copyright")
    return marks


@dataclass(frozen=True)
class BlockModel:
    """emission: mark to its scores as (other, main); transition[a, b]: score of b after a."""

    emission: dict[str, tuple[float, float]]
    transition: np.ndarray

    def main_blocks(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labelling of a whole page; True for main text."""
        (stay, enter), (leave, remain) = self.transition.tolist()
        other = main = 0.0
        back = []
        for i, block in enumerate(blocks):
            scores = [self.emission[m] for m in block_marks(block) if m in self.emission]
            if i:
                from_main = other + stay < main + leave, other + enter < main + remain
                other, main = max(other + stay, main + leave), max(other + enter, main + remain)
                back.append(from_main)
            other += sum(s[0] for s in scores)
            main += sum(s[1] for s in scores)
        labels = [main > other] if blocks else []
        for from_main in reversed(back):
            labels.append(from_main[labels[-1]])
        return labels[::-1]


def _examples(pages: list[list[tuple[str, bool]]]) -> list[tuple[list[Block], list[int]]]:
    """Blocks and labels of labelled pages; a piece's blocks are those that it adds to the page."""
    examples = []
    for page in pages:
        html, labels = "", []
        for piece, main in page:
            html += piece
            labels += [int(main)] * (len(leaf_blocks(html)) - len(labels))
        examples.append((leaf_blocks(html), labels))
    return examples


def train_block_model(
    pages: list[list[tuple[str, bool]]], steps: int = 150, rate: float = 0.1, penalty: float = 0.01
) -> BlockModel:
    """Maximises the likelihood of the pages' labels, less ``penalty`` times the squared weights."""
    examples = _examples(pages)
    names = {m: i for i, m in enumerate(sorted({m for blocks, _ in examples for b in blocks for m in block_marks(b)}))}
    longest = max(len(blocks) for blocks, _ in examples)
    marks = np.zeros((longest, len(examples), len(names)))
    gold = np.zeros((longest, len(examples), 2))
    for p, (blocks, labels) in enumerate(examples):
        for i, (block, label) in enumerate(zip(blocks, labels)):
            marks[i, p, [names[m] for m in block_marks(block)]] = 1
            gold[i, p, label] = 1
    real = gold.sum(axis=2)
    weights = np.zeros((len(names) + 2, 2))  # the last two rows are the transitions
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    flat = marks.reshape(-1, len(names))
    seen = np.concatenate([flat.T @ gold.reshape(-1, 2), np.einsum("ipa,ipb->ab", gold[:-1], gold[1:])])
    for step in range(1, steps + 1):
        scores, move = (flat @ weights[:-2]).reshape(gold.shape), weights[-2:]
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[0] = scores[0]
        for i in range(1, longest):
            ahead = np.logaddexp.reduce(forward[i - 1][:, :, None] + move, axis=1) + scores[i]
            forward[i] = np.where(real[i][:, None] > 0, ahead, forward[i - 1])
        for i in range(longest - 2, -1, -1):
            behind = np.logaddexp.reduce(move + (scores[i + 1] + backward[i + 1])[:, None, :], axis=2)
            backward[i] = np.where(real[i + 1][:, None] > 0, behind, backward[i + 1])
        total = np.logaddexp.reduce(forward[-1], axis=1)
        single = np.exp(forward + backward - total[:, None]) * real[:, :, None]
        double = np.exp(
            forward[:-1, :, :, None] + move + (scores[1:] + backward[1:])[:, :, None, :] - total[:, None, None]
        )
        expected = np.concatenate([flat.T @ single.reshape(-1, 2), np.einsum("ip,ipab->ab", real[1:], double)])
        slope = (seen - expected) / len(examples) - penalty * weights
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope**2
        weights += rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return BlockModel({m: tuple(weights[i].tolist()) for m, i in names.items()}, weights[-2:].copy())


def extract_main_text(
    pages: DataFrame, model: BlockModel | None = None, id_column: str = "page_id", html_column: str = "html"
) -> DataFrame:
    """The id column, ``text`` and ``n_chars`` (code points) of every page.

    Blocks of main text are joined by an empty line, with single spaces
    inside.  Null and empty pages, and those without main text, give an
    empty text; repeated rows and null ids are kept; other columns are
    ignored; no rows give no rows.
    """
    trained = model or train_block_model(labelled_pages())

    def text(html: str) -> str:
        blocks = leaf_blocks(html)
        return "\n\n".join(b.text for b, main in zip(blocks, trained.main_blocks(blocks)) if main)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = [text(html.as_py() or "") for html in part.column(1)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[id_column, "text", "n_chars"],
            )

    named = pages.select(id_column, F.col(html_column).alias("_html"))
    schema = T.StructType([named.schema[0], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return named.mapInArrow(batches, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its address."""
    pages = read_table(spark, tables_dir, "pages")
    page = F.struct("page_id", "url").alias("page")
    return extract_main_text(pages.select(page, "html"), id_column="page").select("page.*", "text", "n_chars")
