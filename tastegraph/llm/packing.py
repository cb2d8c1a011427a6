"""Pack documents into training sequences of a fixed length, in order, cutting where it hurts least.

The tokens of all documents of a task form one stream. Dynamic programming chooses the cuts: every sequence costs its
padding, a cut between two documents nothing, one after a sentence a little and one within a sentence more. The best
start of a sequence that ends at a given place is the least of ``cost + place`` over the last window, which a queue
with rising values gives in constant time.

Sequences whose length is a power of two need no padding. The last window of a task may be cut anywhere, so that its
rest is dealt to such lengths.

The stream is handled in blocks of about 250 sequences. A block ends at the place of its last window that is cheapest
to reach; what follows waits for the next one. No text crosses the network, and every partition of the input has
sequences of its own, so the work spreads as the input does.

Defined results: null and empty texts are one end token. Documents longer than a sequence are cut, without loss. Repeated rows
are packed as often as they occur. An empty table gives an empty table. Other columns are ignored.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.tokens import Remembered, json_tokenizer, packed_ids, word_encoder, words_of
from tastegraph.llm.words import slices

WINDOW = 4096
BLOCK_TOKENS = 1 << 20
#: Costs in tokens of padding: a sequence, a cut after a sentence, and a cut within one.
SEQUENCE, SENTENCE, WITHIN = 4, 8, 32
#: Within a sentence, places for a cut are so many tokens apart.
STEP = 64
SENTENCE_END = re.compile(r"[.!?。！？]+[\"'”’»)\]]*(</w>)?$")
PIECES_PER_BATCH = 20_000


@dataclass
class Waiting:
    """A document, of which ``taken`` tokens are in earlier sequences."""

    key: object
    ids: np.ndarray
    taken: int = 0


def places_to_cut(tokens: np.ndarray, ends: np.ndarray, ends_sentence: np.ndarray, window: int, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places where a sequence may end, starting with 0, and the cost of a cut there; ``ends`` are those of documents."""
    cost = np.full(len(tokens) + 1, -1, dtype=np.int32)
    cost[np.flatnonzero(ends_sentence[tokens]) + 1] = SENTENCE
    cost[ends] = cost[0] = 0
    known = np.flatnonzero(cost >= 0)
    for start, gap in zip(known[:-1], np.diff(known), strict=True) if np.diff(known).max(initial=0) > STEP else ():
        if gap > STEP:
            cost[start + STEP : start + gap : STEP] = WITHIN
    if last:
        rest = cost[-window:]
        rest[rest < 0] = WITHIN
    places = np.flatnonzero(cost >= 0)
    return places, cost[places]


def exact_starts(places: np.ndarray, window: int) -> dict[int, list[int]]:
    """For the places of the last window, the places that are a smaller power of two before them."""
    number = np.full(places[-1] + 1, -1)
    number[places] = np.arange(len(places))
    found: dict[int, list[int]] = {}
    first = int(np.searchsorted(places, places[-1] - window, side="right"))
    for length in (1 << k for k in range(window.bit_length()) if 1 << k < window):
        starts = np.where(places[first:] >= length, number[places[first:] - length], -1)
        for end in np.flatnonzero(starts >= 0).tolist():
            found.setdefault(first + end, []).append(int(starts[end]))
    return found


def best_starts(places: np.ndarray, costs: np.ndarray, window: int, exact: dict[int, list[int]]) -> tuple[list[int], list[int]]:
    """For every place, the number of the place where the sequence that ends there best starts, and the cost up to there."""
    at, start = places.tolist(), [0] * len(places)
    best, values, queue, head = [0] * len(places), [0] * len(places), [0], 0
    for end, (place, cost) in enumerate(zip(at[1:], costs[1:].tolist(), strict=True), 1):
        while at[queue[head]] < place - window:
            head += 1
        chosen = queue[head]
        least = values[chosen] + window - place
        for other in exact.get(end, ()) if exact else ():
            if best[other] < least:
                least, chosen = best[other], other
        start[end], best[end] = chosen, least + cost + SEQUENCE
        value = values[end] = best[end] + place
        while len(queue) > head and values[queue[-1]] >= value:
            queue.pop()
        queue.append(end)
    return start, best


def pack(documents: Iterator[Waiting], ends_sentence: np.ndarray, window: int = WINDOW, block: int = BLOCK_TOKENS) -> Iterator[tuple]:
    """``(documents, tokens, cuts)`` of final sequences: the documents' tokens in a row, and the places of the cuts from 0 on."""
    waiting, size = [], 0
    for document in chain(documents, [None]):
        if document is not None:
            waiting.append(document)
            size += len(document.ids)
            if size < block:
                continue
        if not waiting:
            return
        tokens = np.concatenate([d.ids[d.taken :] for d in waiting])
        ends = np.cumsum([len(d.ids) - d.taken for d in waiting])
        last = document is None
        places, costs = places_to_cut(tokens, ends, ends_sentence, window, last)
        starts, best = best_starts(places, costs, window, exact_starts(places, window) if last else {})
        cuts = [len(places) - 1]
        if not last:
            first = max(1, int(np.searchsorted(places, places[-1] - window, side="right")))
            cuts = [first + int(np.argmin(best[first:]))]
        while cuts[-1]:
            cuts.append(starts[cuts[-1]])
        cuts = places[cuts[::-1]]
        yield waiting, tokens, cuts
        whole = int(np.searchsorted(ends, cuts[-1], side="right"))
        waiting = waiting[whole:]
        if waiting:
            waiting[0] = Waiting(waiting[0].key, waiting[0].ids, len(waiting[0].ids) - int(ends[whole] - cuts[-1]))
        size = len(tokens) - int(cuts[-1])


def _pieces(packed: Iterator[tuple], key_type: pa.DataType, first_sequence: int) -> Iterator[pa.RecordBatch]:
    """The parts of documents in every sequence, with their tokens."""
    for documents, tokens, cuts in packed:
        sizes = np.array([len(d.ids) - d.taken for d in documents])
        begins = np.cumsum(sizes) - sizes
        starts = np.union1d(cuts[:-1], begins[begins < cuts[-1]])
        lengths = np.diff(np.append(starts, cuts[-1]))
        owner = np.searchsorted(begins, starts, side="right") - 1
        sequence = np.searchsorted(cuts, starts, side="right") - 1
        taken, total = np.array([(d.taken, len(d.ids)) for d in documents]).T
        for i in range(0, len(starts), PIECES_PER_BATCH):
            part = slice(i, i + PIECES_PER_BATCH)
            ends = np.cumsum(lengths[part])
            data = tokens[starts[i] : starts[i] + ends[-1]].astype("<u4")
            offsets = pa.py_buffer(np.concatenate(([0], ends * 4)).astype(np.int32))
            columns = {
                "id": pa.array([documents[k].key for k in owner[part].tolist()], key_type),
                "start": pa.array(starts[part] - begins[owner[part]] + taken[owner[part]]),
                "length": pa.array(lengths[part]),
                "tokens": pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(data)]),
                "doc_tokens": pa.array(total[owner[part]]),
                "sequence_id": pa.array(first_sequence + sequence[part]),
                "offset": pa.array(starts[part] - cuts[sequence[part]]),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
        first_sequence += len(cuts) - 1


@lru_cache(maxsize=1)
def prepared_encoder(model: bytes, end_id: int) -> tuple[Remembered, np.ndarray]:
    """The encoder of words, and which tokens end a sentence.

    Both are kept for the next tasks of the same Python process, with the words that the encoder remembers.
    """
    tokenizer = json_tokenizer(model)
    names = [tokenizer.id_to_token(i) or "" for i in range(max(tokenizer.get_vocab_size(), end_id + 1))]
    return word_encoder(model), np.array([bool(SENTENCE_END.search(name)) for name in names])


def _pack_partition(model: bytes, end_id: int, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # the remembered words hold no cycles, and searching millions of them for some takes long
        encode, ends_sentence = prepared_encoder(model, end_id)
        end = packed_ids([end_id])

        def documents(batch: pa.RecordBatch) -> Iterator[Waiting]:
            for start, texts in slices(batch, 1):
                keys = batch.column(0).slice(start, len(texts)).to_pylist()
                for key, found in zip(keys, encode([words_of(t.decode()) for t in texts]), strict=True):
                    yield Waiting(key, np.frombuffer(b"".join([*found, end]), dtype=np.int32))

        first = next(batches, None)
        if first is None:
            return
        every = (d for batch in chain([first], batches) for d in documents(batch))
        yield from _pieces(pack(every, ends_sentence, window), first.column(0).type, TaskContext.get().partitionId() << 32)

    return run


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW
) -> DataFrame:
    """One row per piece of a document: ``id, start, length, tokens, doc_tokens, sequence_id, offset``.

    A document is its text's tokens and ``end_id``. ``start`` counts its tokens before the piece, ``offset`` those before
    the piece in its sequence; ``tokens`` are unsigned 32-bit integers, lowest byte first.
    """
    model = Path(tokenizer_file).read_bytes()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, start bigint, length bigint, tokens binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return texts.mapInArrow(_pack_partition(model, end_id, window), schema)
