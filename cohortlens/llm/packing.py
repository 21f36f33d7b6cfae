"""Packing of tokenised documents into training sequences.

Documents follow each other in table order. Where one sequence ends and the next
begins is chosen by dynamic programming over the ends of documents and
sentences: it minimises the padding plus a penalty for every document that is cut.
The best earlier cut within reach is kept in a monotone queue, so the
work is linear in the number of possible cuts. Every task packs the documents
it reads; nothing is shuffled.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.word_tokens import WordTokenizer
from cohortlens.llm.words import text_buffers

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
#: Cost, in tokens of padding, of cutting a document at a sentence's end or elsewhere.
SENTENCE_PENALTY = 4
WORD_PENALTY = 32
#: Sequences of a power of two tokens need no padding; shorter ones aren't made on purpose.
SHORTEST_UNPADDED = 512
#: Without a sentence's end for so many tokens, a document may be cut anyway.
LONGEST_RUN = 256
#: Documents are packed together once they hold so many tokens.
BLOCK_TOKENS = 1 << 20

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def choose_cuts(places: np.ndarray, penalties: np.ndarray, longest: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Indexes into ``places`` of the best cuts, the first and last place included.

    ``places`` are increasing token positions, at most ``longest`` apart, and
    ``penalties`` the costs of a cut there. A sequence of ``n`` tokens costs
    ``longest - n`` of padding, or none if ``n`` is a power of two from
    ``SHORTEST_UNPADDED`` on.
    """
    unpadded: dict[int, list[int]] = {}
    for size in (1 << k for k in range(SHORTEST_UNPADDED.bit_length() - 1, longest.bit_length())):
        index = np.searchsorted(places, places - size)
        for i in np.flatnonzero(places[index] == places - size).tolist():
            unpadded.setdefault(i, []).append(int(index[i]))
    at, penalty = places.tolist(), penalties.tolist()
    best, parent = [0.0] * len(at), [0] * len(at)
    queue = deque([(float(at[0]), 0)])
    for i in range(1, len(at)):
        place = at[i]
        while at[queue[0][1]] < place - longest:
            queue.popleft()
        value, source = queue[0]
        value += longest - place
        for j in unpadded.get(i, ()):
            if best[j] < value:
                value, source = best[j], j
        value += penalty[i]
        best[i], parent[i] = value, source
        value += place
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, i))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(parent[cuts[-1]])
    return np.array(cuts[::-1])


def possible_cuts(ids: np.ndarray, documents: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a sequence may end, and their penalties. ``documents`` are the
    bounds of the documents in ``ids``."""
    cost = np.full(len(ids) + 1, -1, np.int64)
    cost[np.flatnonzero(sentence_ends[np.minimum(ids, len(sentence_ends) - 1)]) + 1] = SENTENCE_PENALTY
    cost[documents] = 0
    places = np.flatnonzero(cost >= 0)
    gaps = np.diff(places)
    wide = np.flatnonzero(gaps > LONGEST_RUN)
    extra = [np.arange(places[i] + LONGEST_RUN, places[i + 1], LONGEST_RUN) for i in wide]
    if extra:
        cost[np.concatenate(extra)] = WORD_PENALTY
        places = np.flatnonzero(cost >= 0)
    return places, cost[places]


def _pack_block(keys: list, encoded: list[bytes], sentence_ends: np.ndarray, first_sequence: int,
                longest: int) -> tuple[list, int]:
    data = b"".join(encoded)
    documents = np.cumsum([0, *(len(e) // 4 for e in encoded)])
    places, penalties = possible_cuts(np.frombuffer(data, "<u4"), documents, sentence_ends)
    cuts = places[choose_cuts(places, penalties, longest)]
    edges = np.union1d(documents, cuts)
    start = edges[:-1]
    doc = np.searchsorted(documents, start, "right") - 1
    sequence = np.searchsorted(cuts, start, "right") - 1
    pieces = [data[4 * a:4 * b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
    return [pa.array([keys[i] for i in doc]), start - documents[doc], np.diff(edges), pa.array(pieces, pa.binary()),
            np.diff(documents)[doc], sequence + first_sequence, start - cuts[sequence]], first_sequence + len(cuts) - 1


def pack(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
         longest: int = SEQUENCE_TOKENS, end_of_document: int = END_OF_DOCUMENT) -> DataFrame:
    """Pack all documents into sequences of at most ``longest`` tokens.

    One row per piece of a document: its id, ``start`` (tokens of the document
    before it), ``length``, ``ids`` (packed little-endian unsigned 32-bit
    integers), ``doc_tokens``, and its place: ``sequence_id`` and ``offset``. Each
    document ends with ``end_of_document``, so a null or empty text has one
    token. Repeated and null ids are kept as they are; no rows give no pieces.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    final = np.array([end_of_document], "<u4").tobytes()
    id_type = docs.schema[doc_id].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has its own: Spark reuses its workers, and the remembered chunks would take
        # memory from whatever they run next.
        tokenizer = WordTokenizer(definition.value)
        ends = tokenizer.sentence_ends()
        sequence = TaskContext.get().partitionId() << 36
        keys, encoded, held = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal sequence
            columns, sequence = _pack_block(keys, encoded, ends, sequence, longest)
            columns[0] = columns[0].cast(kind)
            return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                                              [doc_id, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            kind = batch.column(0).type
            data, offsets = text_buffers(batch.column(1))
            for key, a, b in zip(batch.column(0).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                ids = tokenizer.encode(data[a:b].tobytes()) + final
                keys.append(key)
                encoded.append(ids)
                held += len(ids) // 4
                if held >= BLOCK_TOKENS:
                    yield flush()
                    keys, encoded, held = [], [], 0
        if keys:
            yield flush()

    return docs.select(doc_id, text).mapInArrow(pieces, f"`{doc_id}` {id_type}, {PIECES}")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole document table; each piece carries the checksum of its ids."""
    packed = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
