"""Token counts of the sections of documents.

A document is encoded once, as a whole. The bytes of its tokens give every token a
span in the text, which is matched with the spans of the document's lines. A
token that crosses a line's end counts for the line that holds most of its bytes,
and for the earlier one if two hold as many. So the counts of a document's
sections always add up to its own.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.words import text_buffers

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Long texts are encoded in parts of about so many characters. They are parted before
#: a single space between two words, where the encoder never joins characters.
PART_CHARACTERS = 100_000
_SAFE = re.compile(r"(?<=\S) (?=\S)")


class SpanEncoder:
    """Encodes texts with a file of byte-pair ranks and tells each token's bytes."""

    def __init__(self, ranks: bytes):
        pairs = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=pairs, special_tokens={})
        self._sizes = np.zeros(max(pairs.values()) + 1, np.int64)
        self._sizes[list(pairs.values())] = [len(token) for token in pairs]

    def token_bounds(self, text: str) -> np.ndarray:
        """The byte offset where each token of the text begins, and the text's end."""
        sizes, at = [np.zeros(1, np.int64)], 0
        while at < len(text):
            found = _SAFE.search(text, at + PART_CHARACTERS) if len(text) - at > PART_CHARACTERS else None
            end = found.start() if found else len(text)
            sizes.append(self._sizes[self._encoding.encode_to_numpy(text[at:end])])
            at = end
        return np.cumsum(np.concatenate(sizes))


def count_by_section(tokens: np.ndarray, sections: np.ndarray) -> np.ndarray:
    """Tokens of each section. Both arguments are byte bounds that begin at 0; the
    sections leave no gaps."""
    first = np.searchsorted(sections, tokens[:-1], "right") - 1
    last = np.searchsorted(sections, tokens[1:], "left") - 1
    for i in np.flatnonzero(first < last):
        parts = np.clip(sections[first[i]:last[i] + 2], tokens[i], tokens[i + 1])
        first[i] += int(np.argmax(np.diff(parts)))
    return np.bincount(first, minlength=len(sections) - 1)


_ENCODERS: dict[bytes, SpanEncoder] = {}


def _encoder(ranks: bytes) -> SpanEncoder:
    if ranks not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[ranks] = SpanEncoder(ranks)
    return _ENCODERS[ranks]


def count_section_tokens(docs: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each line of each document: its id, ``section`` (from 0),
    ``n_chars`` and ``n_tokens`` of the line with its line feed, and ``doc_tokens``.

    A null or empty text has one section without tokens. Repeated and null ids
    are kept as they are.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema[doc_id].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            rows, section, chars, counts, totals = [], [], [], [], []
            for i, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                line = data[low:high]
                feeds = np.flatnonzero(line == 10) + 1
                bounds = np.concatenate([[0], feeds[feeds < len(line)], [len(line)]])
                tokens = encoder.token_bounds(line.tobytes().decode())
                heads = np.concatenate([[0], np.cumsum((line & 0xC0) != 0x80)])
                rows.append(np.full(len(bounds) - 1, i))
                section.append(np.arange(len(bounds) - 1))
                chars.append(np.diff(heads[bounds]))
                counts.append(count_by_section(tokens, bounds) if high > low else np.zeros(1, np.int64))
                totals.append(np.full(len(bounds) - 1, len(tokens) - 1))
            if rows:
                ids = batch.column(0).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(np.concatenate(c)) for c in (section, chars, counts, totals))],
                                                 [doc_id, "section", "n_chars", "n_tokens", "doc_tokens"])

    return docs.select(doc_id, text).mapInArrow(
        count, f"`{doc_id}` {id_type}, section long, n_chars long, n_tokens long, doc_tokens long")


def count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all sections of the document table, by the byte-level
    vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_section_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)
