"""Pack tokenized documents into as few fixed-length sequences as possible.

Documents are tokenized once. How many pieces have each length is all that the
search for a packing needs: at most one number per length up to the sequence
length. The plan then says, for the k-th piece of each length, where it goes.

Where the order of documents matters, as after mixing sources, spans of
consecutive documents are packed one by one, all in parallel.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.bins import complete
from salesmart.llm.common import numbered, numbered_in_tasks, stored, text_of

#: The split pattern of byte-level BPE, with possessive repeats that never backtrack.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


#: Bits of a sequence number that tell the pieces of one document apart; a text of 2 GB has fewer pieces of 2048 ids.
PIECE_BITS = 21


@cache
def encoder(definition: str) -> Callable[[str], list[int]]:
    """Token ids of a text for a tokenizer file's content, without added special tokens.

    Plain byte-level BPE whose ids follow its merges runs on tiktoken, which
    gives the same ids in a fifth of the time; anything else on tokenizers.
    """
    spec = json.loads(definition)
    model, splitter = spec["model"], {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    merges = [m if isinstance(m, str) else " ".join(m) for m in model.get("merges", [])]
    plain = (
        model.get("type", "BPE") == "BPE"
        and not (spec["normalizer"] or model.get("dropout") or model.get("ignore_merges"))
        and splitter.items() <= (spec["pre_tokenizer"] or {}).items()
        and all(model["vocab"].get(m.replace(" ", "")) == 256 + i for i, m in enumerate(merges))
    )
    if not plain:
        slow = Tokenizer.from_str(definition)
        return lambda text: slow.encode(text, add_special_tokens=False).ids
    # Byte-level vocabularies write a byte as itself if it is printable, else as the next character from 256 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in t): i for t, i in model["vocab"].items() if t not in special}
    fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        if any(s in text for s in special):
            return fast.encode(text, allowed_special="all", disallowed_special=())
        return fast.encode_ordinary(text)

    return encode


def _pieces(batches: Iterator[pa.RecordBatch], definition: str, room: int, end: int, with_ids: bool = False) -> Iterator[pa.RecordBatch]:
    """One row per piece: all columns but the last, which is the text, then piece, start, length, checksum and, if wanted, ids."""
    encode = encoder(definition)
    names = ["piece", "start", "length", "ids_crc32", "ids"][: 4 + with_ids]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    for batch in (b.slice(i, 1000) for b in batches for i in range(0, len(b), 1000)):
        rows = []
        for row, text in enumerate(batch.columns[-1]):
            ids = np.array([*encode(text.as_py()), end], dtype="<u4")
            cuts = [0, *range(len(ids) % room or room, len(ids) + 1, room)]
            for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                rows.append((row, k, a, b - a, zlib.crc32(ids[a:b]), ids[a:b].astype(np.int32) if with_ids else None))
        of, *columns = list(zip(*rows, strict=True)) or [[]] * 6
        same = [c.take(pa.array(of, pa.int32())) for c in batch.columns[:-1]]
        added = [pa.array(c, t) for c, t in zip(columns[: len(names)], types, strict=False)]
        yield pa.RecordBatch.from_arrays([*same, *added], names=[*batch.schema.names[:-1], *names])


def _places(length: np.ndarray, rank: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece from its length and number; runs: length, first number, copies, sequence, offset."""
    run = runs[np.searchsorted(runs[:, 0] << 44 | runs[:, 1], length << 44 | rank, side="right") - 1]
    turn, place = np.divmod(rank - run[:, 1], run[:, 2])
    return run[:, 3] + turn, run[:, 4] + place * length


def _placed(batches: Iterator[pa.RecordBatch], runs: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
        added = [pa.array(c) for c in _places(length, rank, runs)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:5], *added], names=[*batch.schema.names[:5], "sequence_id", "offset"])


def plan_runs(counts: dict[int, int], room: int) -> np.ndarray:
    """The packing plan as runs of equally long pieces, sorted by length and number."""
    runs, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for times, items in complete(counts, room):
        offset = 0
        for length, copies in items:
            runs.append((length, taken[length], copies, sequence, offset))
            taken[length] += times * copies
            offset += length * copies
        sequence += times
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


def pack(
    docs: DataFrame, tokenizer_file: str, room: int = 2048, end: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place every document, tokenized and closed by the `end` id, in sequences of at most `room` ids.

    Only documents longer than `room` are cut; their first piece takes the odd
    length and all others are full. Returns one row per piece: the id, piece
    (from 0), start (ids before it in its document), length, ids_crc32 (of its
    little-endian 32-bit ids), sequence_id and offset. Sequences are filled
    without gaps. A null or empty text is a single `end` id. Repeated rows are
    packed as often as they come, a null id is kept, other columns are ignored,
    and an empty table gives no pieces. The tokenizer file is read here and
    sent along, so executors need no copy.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    source = docs.select(F.col(id_col).cast("long").alias("_id"), text_of(text_col).alias("_text"))
    cut = partial(_pieces, definition=definition, room=room, end=end)
    pieces = source.mapInArrow(cut, "_id long, piece int, start long, length long, ids_crc32 long")
    pieces = stored(numbered_in_tasks(pieces, "length"), "pieces")

    # At most `room` lengths exist, so this count is small for any number of documents.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    ranked = numbered(pieces, "length", "block", "nth", "rank")
    ranked = ranked.select("_id", "piece", "start", "length", "ids_crc32", "rank")
    schema = "_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInArrow(partial(_placed, runs=plan_runs(counts, room)), schema).withColumnRenamed("_id", id_col)


def in_stored_order(table: DataFrame) -> DataFrame:
    """Add `_position`, dense from 0, to a table read from parquet: the order in which its rows were written."""
    rows = table.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = table.groupBy(F.col("_metadata.file_name").alias("_file")).count()
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("_file", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))  # one row for each file
    return rows.join(starts, "_file").withColumn("_position", F.col("_start") + F.col("_row")).drop("_file", "_row", "_start")


def _span_packed(span: pa.Table, room: int) -> pa.Table:
    """Place the pieces of one span; a sequence is named after the first document in it."""
    length, position = span["length"].to_numpy(), span["_position"].to_numpy()
    lengths, counts = np.unique(length, return_counts=True)
    order = np.lexsort((position, length))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
    sequence, offset = _places(length, rank, plan_runs(dict(zip(lengths.tolist(), counts.tolist(), strict=True)), room))
    first = np.full(sequence.max() + 1, position.max())
    np.minimum.at(first, sequence, position)
    return span.append_column("sequence_id", pa.array(first[sequence] << PIECE_BITS)).append_column("offset", pa.array(offset))


def pack_in_order(
    docs: DataFrame,
    tokenizer_file: str,
    room: int = 2048,
    end: int = 0,
    span: int = 1 << 14,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack a stored table so that sequences follow the order in which its rows were written.

    Every `span` consecutive documents are packed by themselves, as `pack` does
    with all, so a span wastes at most what its last sequences leave empty. In
    order of sequence_id, which has gaps, all sequences of a span come before
    those of the next. Returns the columns of `pack` and the token ids of each
    piece. Nulls, empty texts, repeated rows and empty tables are treated as
    `pack` treats them.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    source = in_stored_order(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")))
    source = source.select(F.col("_id").cast("long").alias("_id"), "_position", text_of("_text").alias("_text"))
    cut = partial(_pieces, definition=definition, room=room, end=end, with_ids=True)
    schema = "_id long, _position long, piece int, start long, length long, ids_crc32 long, ids array<int>"
    pieces = stored(source.mapInArrow(cut, schema), "ordered-pieces")
    # A full piece is a sequence of its own. Of each document at most one piece is left, so a group has at most `span` rows.
    full = pieces.where(F.col("length") == room).select(
        "*", (F.shiftleft("_position", PIECE_BITS) + F.col("piece") + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    shared = pieces.where(F.col("length") < room).groupBy(F.floor(F.col("_position") / span))
    shared = shared.applyInArrow(lambda t: _span_packed(t, room), schema + ", sequence_id long, offset long")
    return full.unionByName(shared).select(
        F.col("_id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids"
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """The token ids of every sequence, and where each of its documents begins: sequence_id, ids, doc_ids, offsets.

    `pieces` comes from `pack_in_order`. A sequence has no more pieces than ids, so groups stay small.
    """
    parts = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts"))
    return parts.select(
        "sequence_id",
        F.flatten("parts.ids").alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
