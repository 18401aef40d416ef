"""Remove lines that repeat an earlier line, equal to it or a few edits away.

Equal lines are found by hash. For the rest a line is cut into one segment more
than the edits allowed, so two lines within reach share at least one segment
whole, near the same place. Lines meet through those segments and lengths, and
a banded bit-parallel edit distance decides.

Short lines are compared by characters. Near copies of long lines have whole
words replaced, so those are compared by words, and may differ in more of them
the longer they are.

Lines made from one template share segments by the thousand. Such crowded
segments are not compared pair by pair: their lines are matched on everything
outside an ever smaller window, until few lines share a key. Crowds of long
lines are compared with their first line, and only lines that differ from it
with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import bit_table, by_filter, filter_bits, slot_of, stored, text_of

#: A key that more lines than this can be found under is crowded.
CROWD = 32

#: Into how many parts each crowded window is cut.
CUTS = 16

#: Lines are compared by words from this number of words on. One edit of a
#: character changes at most two words, so these may always differ in two.
LONG = 32

#: Long lines may differ in one word of so many, and in no more than MOST.
WORDS_AN_EDIT = 16
MOST = 3

#: An odd number whose powers tell the places of words apart.
BASE = 0x9E3779B97F4A7C15

#: Lines of a crowd that one task compares with others at a time.
BLOCK = 4096

#: Characters whose words are hashed at a time.
CHUNK = 1 << 19

#: Whether a character is white space, by its code; the last entry stands for all codes from there on.
SPACES = np.array([chr(code).isspace() for code in range(0x3002)])


def blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\v\f")) == ""


def within(a: str | list[str], b: str | list[str], limit: int) -> bool:
    """Whether the edit distance of two strings, or lists of words, is at most `limit`, from 2 * limit + 1 cells held as bits."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > limit:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(b))
    a, b = a[start:], b[start:]
    end = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b), strict=False)) if x != y), len(b))
    a, b = a[: len(a) - end], b[: len(b) - end]
    if len(a) <= limit:
        return True
    width = 2 * limit + 1
    full, top = (1 << width) - 1, 1 << (width - 1)
    plus, minus, distance, row = full ^ ((1 << limit) - 1), 0, limit, top >> 1
    for j, c in enumerate(b):
        equal = sum(1 << k for k in range(width) if 0 <= j - limit + k < len(a) and a[j - limit + k] == c)
        diagonal = ((((equal & plus) + plus) ^ plus) | equal | minus) & full
        right, left = (minus | ~(diagonal | plus)) & full, diagonal & plus
        if j < len(a) - limit:
            distance += not diagonal & top
        else:
            distance += bool(right & row) - bool(left & row)
            row >>= 1
        if distance > 2 * limit + len(a) - len(b):
            return False
        plus, minus = (left | ~(diagonal >> 1 | right)) & full, diagonal >> 1 & right
    return distance <= limit


def word_edits(words: int | np.ndarray) -> np.ndarray:
    """In how many words a line of so many words may differ from another that is no shorter."""
    return np.where(np.asarray(words) >= LONG, np.minimum(np.asarray(words) // WORDS_AN_EDIT, MOST), 0)


def alike(a: str, b: str, edits: int) -> bool:
    """Whether two lines differ in at most `edits` characters, or in as many words as the shorter one allows."""
    x, y = a.split(), b.split()
    limit = int(word_edits(min(len(x), len(y))))
    return (limit > 0 and within(x, y, limit)) or within(a, b, edits)


def segment_bounds(length: int, parts: int) -> list[tuple[int, int]]:
    return [(length * i // parts, length * (i + 1) // parts) for i in range(parts)]


def line_keys(line: str, edits: int) -> dict[tuple[int, int], bool]:
    """(key, shorter) under which a line finds lines that are `shorter` characters shorter, and whether it can be found there itself.

    A line is found under its own segments. Of the places where a segment of a
    shorter line could lie, only those are tried that leave the edits before
    and after it within the limit.
    """
    n, found = len(line), {}
    # In ASCII text, bytes and characters have the same places.
    data = line.encode() if line.isascii() else None
    for shorter in range(min(edits, n - 1) + 1):
        for i, (a, b) in enumerate(segment_bounds(n - shorter, edits + 1)):
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                if 0 <= a + shift and b + shift <= n:
                    text = data[a + shift : b + shift] if data else line[a + shift : b + shift].encode("utf-8", "surrogatepass")
                    key = segment_key(text, i, n - shorter), shorter
                    found[key] = found.get(key, False) or shorter == shift == 0
    return found


def own_keys(line: str, edits: int) -> set[tuple[int, int]]:
    """(key, 0) of each of a line's own segments, under which it can be found."""
    return {key for key, own in line_keys(line, edits).items() if own}


def lookup_keys(line: str, edits: int) -> set[tuple[int, int]]:
    """(key, shorter) under which a line finds others."""
    return set(line_keys(line, edits))


def segment_key(text: bytes, part: int, length: int) -> int:
    return xxhash.xxh64_intdigest(text, part << 40 | length) - (1 << 63)


def letter_sketches(lines: list[str]) -> list[int]:
    """32 parities of letter counts for each line, none of them empty; an edit changes at most two."""
    if not lines:
        return []
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(line) for line in lines])
    odd = np.bitwise_xor.reduceat(np.uint32(1 << 31) >> (codes & 31), np.cumsum(sizes) - sizes)
    return (odd.astype(np.int64) - (1 << 31)).tolist()


def letter_sketch(line: str) -> int:
    """The sketch of a single line, which may be empty."""
    return letter_sketches([line])[0] if line else -(1 << 31)


@lru_cache(maxsize=1)
def running_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of BASE and their inverses, modulo 2**64."""
    powers, inverse = (np.full(1 << bits, x, np.uint64) for x in (BASE, pow(BASE, -1, 1 << 64)))
    powers[0] = inverse[0] = 1
    return np.multiply.accumulate(powers), np.multiply.accumulate(inverse)


def running_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sums, inverse): the values from a to b, wherever they stand, have the key (sums[b] - sums[a]) * inverse[a]."""
    powers, inverse = running_powers(max(len(values), 2 * CHUNK - 1).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return sums, inverse


def word_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of some lines, which follow each other, and how many words each line has.

    Words are those of str.split. All are hashed at once, by running sums of
    characters times powers.
    """
    codes = np.frombuffer("\n".join([*lines, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    edges = np.flatnonzero(np.diff(SPACES[np.minimum(codes, len(SPACES) - 1)], prepend=True))
    first, last = edges[::2], edges[1::2]
    sums, inverse = running_sums(codes)
    hashes = (sums[last] - sums[first]) * inverse[first]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(BASE)
    ends = np.cumsum([len(line) + 1 for line in lines])
    return hashes ^ (hashes >> np.uint64(32)), np.diff(np.searchsorted(first, ends), prepend=0)


def word_segment_keys(hashes: np.ndarray, sizes: np.ndarray, own: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(line, key, shorter) for segments of long lines, whose words' hashes follow each other.

    The segments are those of a line itself or, with own=False, all others of
    line_keys, counted in words. How many a line has follows from its length.
    Running sums of hashes times powers give the key of any segment in one step.
    """
    sums, inverse = running_sums(hashes)
    starts, found = np.cumsum(sizes) - sizes, [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32))]
    for shorter in range(1 if own else MOST + 1):
        allowed = word_edits(sizes - shorter)
        for edits in range(1, MOST + 1):
            lines = np.flatnonzero(allowed == edits)
            length = sizes[lines] - shorter
            for part in range(edits + 1):
                first, last = (starts[lines] + length * i // (edits + 1) for i in (part, part + 1))
                for shift in range(max(-part, shorter - (edits - part)), min(part, shorter + edits - part) + 1):
                    if own == (shorter == 0 and shift == 0):
                        key = (sums[last + shift] - sums[first + shift]) * inverse[first + shift]
                        key = (key ^ (length + (part << 40)).astype(np.uint64)) * np.uint64(BASE)
                        found.append((lines, key ^ (key >> np.uint64(32)), np.full(len(lines), shorter, np.int32)))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _keyed(batches: Iterator[pa.RecordBatch], edits: int, shortest: int) -> Iterator[pa.RecordBatch]:
    """All keys of all lines: those that a line looks others up under, and whether it can be found there itself."""
    names = ["key", "doc", "pos", "sketch", "shorter", "own"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_()]
    for batch in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
        found = []
        for doc, text, stay in zip(*(batch.column(c).to_pylist() for c in ("_id", "_text", "stay")), strict=True):
            lines = text.split("\n")
            for pos in (p for p in stay if len(lines[p]) >= shortest):
                # More than LONG words take more than 2 * LONG characters.
                if edits == 1 and len(lines[pos]) > 2 * LONG and len(lines[pos].split(maxsplit=LONG)) > LONG:
                    continue
                found.append((doc, pos, lines[pos]))
        sketches = letter_sketches([line for _, _, line in found])
        rows = []
        for (doc, pos, line), sketch in zip(found, sketches, strict=True):
            rows += [(k, doc, pos, sketch, s, own) for (k, s), own in line_keys(line, edits).items()]
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def _staying(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[tuple[list[int], list[int], list[str]]]:
    """(documents, places, lines) of the lines that stay and have `shortest` characters, about CHUNK characters at a time."""
    docs, places, found, size = [], [], [], 0
    for batch in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
        for doc, text, stay in zip(*(batch.column(c).to_pylist() for c in ("_id", "_text", "stay")), strict=True):
            lines = text.split("\n")
            for pos in stay:
                if len(lines[pos]) >= shortest:
                    docs.append(doc)
                    places.append(pos)
                    found.append(lines[pos])
                    size += len(lines[pos])
                    if size >= CHUNK:
                        yield docs, places, found
                        docs, places, found, size = [], [], [], 0
    if found:
        yield docs, places, found


def _word_keyed(batches: Iterator[pa.RecordBatch], own: bool, shortest: int) -> Iterator[pa.RecordBatch]:
    """The keys under which long lines can be found or, with own=False, all others under which they look for lines."""
    # So many words and the spaces between them take at least this many characters.
    for docs, places, lines in _staying(batches, max(shortest, 2 * LONG - 1)):
        hashes, sizes = word_hashes(lines)
        long = sizes >= LONG
        if long.any():
            hashes, sizes = hashes[np.repeat(long, sizes)], sizes[long]
            # 32 parities of word counts; a changed word changes at most two.
            bits = np.uint32(1) << (hashes & np.uint64(31)).astype(np.uint32)
            sketch = np.bitwise_xor.reduceat(bits, np.cumsum(sizes) - sizes).view(np.int32)
            line, key, shorter = word_segment_keys(hashes, sizes, own)
            columns = [key.view(np.int64), np.array(docs)[long][line], np.array(places, np.int32)[long][line], sketch[line], shorter]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "doc", "pos", "sketch", "shorter"])


def window_keys(line: str, shorter: int, windows: Sequence[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """(key, start, end) for each part of the windows; the key stands for all of the line but that part.

    With shorter=1 the keys are those of lines one character shorter. Two lines
    one edit apart that share the key of a window also share that of one part.
    """
    data, length, found = line.encode("utf-32-le", "surrogatepass"), len(line) - shorter, []
    for first, last in windows:
        step = -(-(last - first) // CUTS) or 1
        for start in range(first, last, step):
            end = min(start + step, last)
            before = xxhash.xxh64_intdigest(data[: 4 * start], length)
            after = xxhash.xxh64_intdigest(data[4 * (end + shorter) :], before ^ (start << 32 | end))
            found.append((after - (1 << 63), start, end))
    return found


def _windowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["key", "doc", "pos", "sketch", "shorter", "start", "end"]
    types = [pa.int64(), pa.int64(), *[pa.int32()] * 5]
    for batch in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
        rows, found = [], batch.to_pylist()
        for r, sketch in zip(found, letter_sketches([r["line"] for r in found]), strict=True):
            keys = window_keys(r["line"], r["shorter"], [(w["start"], w["end"]) for w in r["windows"]])
            rows += [(key, r["doc"], r["pos"], sketch, r["shorter"], start, end) for key, start, end in keys]
        columns = list(zip(*rows, strict=True)) or [[]] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def _verified(batches: Iterator[pa.RecordBatch], edits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = [alike(a.as_py(), b.as_py(), edits) for a, b in zip(batch.column("earlier"), batch.column("line"), strict=True)]
        yield batch.select(["doc", "pos"]).filter(pa.array(near, pa.bool_()))


def _joined(docs: DataFrame, more: DataFrame) -> DataFrame:
    """Left join on _id in which only documents that may have a partner are shuffled."""
    slot = slot_of(F.xxhash64("_id"), filter_bits(more.count()))
    table = bit_table(more.select(slot.alias("slot")))
    alone = by_filter(docs, table, slot, keep=False)
    return by_filter(docs, table, slot).join(more, "_id", "left").unionByName(alone, allowMissingColumns=True)


def _crowded(own: DataFrame) -> DataFrame:
    return stored(own.groupBy("key").count().where(F.col("count") > CROWD).select("key"), "crowded-keys")


def _maybe_among(keys: DataFrame) -> Column:
    """Whether a row's key may be among `keys`, by a plain look into an array of at most 16 MB of bits."""
    bits = filter_bits(keys.count())
    slot = slot_of(F.col("key"), bits)
    table = bit_table(keys.select(slot.alias("slot")))
    words = keys.sparkSession.range(bits >> 6).join(table, F.col("id") == F.col("word"), "left")
    words = words.agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("words"))
    word = F.get(words.select("words.bits").scalar(), F.shiftright(slot, 6).cast("int"))
    return F.getbit(word, slot.bitwiseAND(F.lit(63).cast("long")).cast("int")) == 1


def _apart(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose key is among `keys`, and all others; only rows that may be among them, which are few, are shuffled."""
    hit = _maybe_among(keys)
    maybe = rows.where(hit)
    return maybe.join(keys, "key", "left_semi"), rows.where(~hit).unionByName(maybe.join(keys, "key", "left_anti"))


def _met(own: DataFrame, longer: DataFrame, edits: int) -> DataFrame:
    """Pairs of different lines that share a key and whose letters allow them to be within reach."""
    own = own.select("key", F.struct("doc", "pos").alias("x"), F.col("sketch").alias("s"))
    longer = longer.select("key", F.struct("doc", "pos").alias("y"), "sketch", "shorter")
    apart = F.expr("bit_count((s ^ sketch) & 4294967295L)")
    met = own.join(longer, "key").where(F.expr("x <> y and (shorter > 0 or x < y)") & (apart <= 2 * edits))
    return met.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"), apart.alias("apart"))


def _lines_at(kept: DataFrame, places: DataFrame) -> DataFrame:
    """The text of the lines at the given places: doc, pos, line."""
    wanted = places.select("doc", "pos").distinct().groupBy(F.col("doc").alias("_id")).agg(F.collect_list("pos").alias("places"))
    texts = _joined(kept.select("_id", "_text"), stored(wanted, "line-places")).where("places is not null")
    texts = texts.select("_id", F.split("_text", "\n").alias("lines"), F.explode("places").alias("pos"))
    return texts.select(F.col("_id").alias("doc"), "pos", F.expr("lines[pos]").alias("line"))


def _met_in_crowds(lines: DataFrame) -> DataFrame:
    """Pairs of lines that may be one edit apart, found without comparing all lines of a crowd.

    Each pass cuts the windows of crowded keys into parts, so the passes grow
    with the logarithm of the longest line. Under the last keys, lines differ in
    one place only, and by one character.
    """
    lines = stored(lines, "crowd-lines")
    whole = F.array(F.struct(F.lit(0).alias("start"), (F.length("line") - F.col("shorter")).alias("end")))
    todo = lines.withColumn("shorter", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("windows", whole)
    found = None
    while True:
        schema = "key long, doc long, pos int, sketch int, shorter int, start int, end int"
        keys = stored(todo.select("doc", "pos", "line", "shorter", "windows").mapInArrow(_windowed, schema), "window-keys")
        crowded = _crowded(keys.where("shorter = 0 and end - start > 1"))
        busy, calm = _apart(keys, crowded)
        pairs = _met(calm.where("shorter = 0"), calm, edits=1)
        found = pairs if found is None else found.unionByName(pairs)
        if crowded.isEmpty():
            return found
        windows = busy.groupBy("doc", "pos", "shorter").agg(F.collect_set(F.struct("start", "end")).alias("windows"))
        todo = lines.join(windows, ["doc", "pos"])


def _confirmed(kept: DataFrame, pairs: DataFrame, edits: int) -> DataFrame:
    """The later line (doc, pos) of every pair of places (x, y) whose lines are alike.

    A line needs only one partner, so each is compared with the closest by its
    sketch first, and with all others only if that one is not alike.
    """
    texts = _lines_at(kept, pairs.select("x.*").union(pairs.select("y.*")))
    texts = stored(texts.select(F.struct("doc", "pos").alias("at"), "line"), "candidate-lines")

    def later(pairs: DataFrame) -> DataFrame:
        checked = pairs.join(texts.select(F.col("at").alias("x"), F.col("line").alias("earlier")), "x")
        checked = checked.join(texts.withColumnRenamed("at", "y"), "y").select("y.doc", "y.pos", "earlier", "line")
        return checked.mapInArrow(partial(_verified, edits=edits), "doc long, pos int")

    closest = pairs.groupBy("y").agg(F.min(F.struct("apart", "x")).alias("best")).select("best.x", "y")
    near = stored(later(closest), "near-closest")
    rest = pairs.join(near.select(F.struct("doc", "pos").alias("y")), "y", "left_anti").select("x", "y")
    return near.unionByName(later(rest))


def _met_by_words(kept: DataFrame, edits: int, shortest: int) -> tuple[DataFrame, DataFrame | None]:
    """Pairs of long lines that may be alike, and lines already known to be like an earlier one."""
    source, schema = kept.select("_id", "_text", "stay"), "key long, doc long, pos int, sketch int, shorter int"
    own = stored(source.mapInArrow(partial(_word_keyed, own=True, shortest=shortest), schema), "word-segments")
    counts = own.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("doc", "pos", "sketch")).alias("first"))
    counts = stored(counts.where("n > 1"), "shared-segments")
    looked = source.mapInArrow(partial(_word_keyed, own=False, shortest=shortest), schema).where(_maybe_among(own.select("key")))
    looked = stored(looked.unionByName(_apart(own, counts.select("key"))[0]), "word-lookups")
    crowds = stored(counts.where(F.col("n") > CROWD), "crowded-segments")
    if crowds.isEmpty():
        return _met(own, looked, MOST), None
    (busy, calm), (busy_looked, calm_looked) = _apart(own, crowds.select("key")), _apart(looked, crowds.select("key"))
    pairs = _met(calm, calm_looked, MOST)

    # Lines of one template are mostly like the first of their crowd, and then need no other partner.
    star = busy.unionByName(busy_looked).select("key", "sketch", F.struct("doc", "pos").alias("y")).join(crowds, "key")
    apart = F.expr("bit_count((sketch ^ first.sketch) & 4294967295L)").alias("apart")
    star = star.select(F.struct("first.doc", "first.pos").alias("x"), "y", apart).where(f"x < y and apart <= {2 * MOST}")
    star = stored(star.distinct(), "crowd-firsts")
    known = stored(_confirmed(kept, star, edits).distinct(), "known-lines")
    blocks = crowds.select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))

    def unknown(rows: DataFrame) -> DataFrame:
        rows = rows.join(known, ["doc", "pos"], "left_anti").join(blocks, "key")
        rows = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        return rows.withColumn("key", F.xxhash64("key", "block"))

    def spread(rows: DataFrame) -> DataFrame:
        rows = rows.join(blocks, "key").withColumn("block", F.pmod(F.hash("doc", "pos"), "blocks"))
        return rows.withColumn("key", F.xxhash64("key", "block"))

    pairs = pairs.unionByName(_met(spread(busy), unknown(busy_looked), MOST))
    return pairs.unionByName(_met(unknown(busy), spread(busy_looked.where("shorter > 0")), MOST)), known


def remove_repeated_lines(
    docs: DataFrame, edits: int = 1, shortest: int = 20, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()
) -> DataFrame:
    """Drop every line that equals an earlier line or is nearly the same.

    What may differ grows with the length of the shorter line. Below `shortest`
    characters nothing may: in short lines a single character makes another
    word. From there on `edits` characters may be inserted, deleted or replaced,
    from 32 words on also two words, and from 48 words on three.

    Earlier means a smaller id, or the same id and a place further up; of each
    set of equal lines the first stays unless a near one comes before it. Blank
    lines always stay. Returns one row per input row: the id, n_lines,
    n_removed, and text without the removed lines. A null text has one empty
    line. Ids should be unique: of rows with equal ids and lines, all keep the
    same lines. Rows with a null id are returned as they are. Of other columns,
    those named in `keep` are passed along. Crowds of lines from one template
    take time in proportion to their number with edits=1, long ones as far as
    they are like the first of their crowd; all others are compared pair by pair.
    """
    source = docs.select(
        F.col(id_col).cast("long").alias("_id"), text_of(text_col).alias("_text"), *[F.col(c).alias(f"_keep_{c}") for c in keep]
    )
    named = source.select("_id", "_text").where("_id is not null")
    lines = named.select("_id", F.posexplode(F.split("_text", "\n"))).where(~blank(F.col("col")))
    hashes = lines.select("_id", "pos", F.xxhash64("col").alias("a"), F.xxhash64(F.lit(1), "col").alias("b"))
    firsts = hashes.groupBy("a", "b").agg(F.min(F.struct("_id", "pos")).alias("first"))
    firsts = firsts.groupBy(F.col("first._id").alias("_id")).agg(F.collect_list("first.pos").alias("stay"))
    firsts = stored(firsts, "first-lines")
    kept = stored(named.join(firsts, "_id"), "lines-once")

    # Each line is looked up under its own segments by lines as long or longer.
    schema = "key long, doc long, pos int, sketch int, shorter int, own boolean"
    keys = kept.select("_id", "_text", "stay").mapInArrow(partial(_keyed, edits=edits, shortest=shortest), schema)
    keys = stored(keys, "segment-keys")
    if edits == 1:
        crowded = _crowded(keys.where("own"))
        busy, calm = _apart(keys, crowded)
        pairs = _met(calm.where("own"), calm, edits)
        if not crowded.isEmpty():
            pairs = pairs.unionByName(_met_in_crowds(_lines_at(kept, busy)))
    else:
        pairs = _met(keys.where("own"), keys, edits)
    by_words, known = _met_by_words(kept, edits, shortest)
    pairs = stored(pairs.unionByName(by_words).distinct(), "similar-lines")
    near = _confirmed(kept, pairs, edits)
    near = near.unionByName(known) if known else near
    near = stored(near.groupBy(F.col("doc").alias("_id")).agg(F.collect_set("pos").alias("near")), "near-lines")

    stay = _joined(firsts, near).select(
        "_id", F.array_except("stay", F.coalesce("near", F.array().cast("array<int>"))).alias("stay")
    )
    # Set operations on places take time in proportion to the lines of a document.
    out = source.join(stay, "_id", "left").withColumn("every", F.split("_text", "\n"))
    places = F.coalesce("stay", F.array().cast("array<int>"))
    always = F.transform("every", lambda line, i: F.when(F.col("_id").isNull() | blank(line), i))
    left = F.array_intersect(F.transform("every", lambda line, i: i), F.concat(places, always))
    out = out.withColumn("left", left).withColumn("left", F.transform("left", lambda i: F.get("every", i)))
    return out.select(
        F.col("_id").alias(id_col),
        F.size("every").alias("n_lines"),
        (F.size("every") - F.size("left")).alias("n_removed"),
        F.concat_ws("\n", "left").alias("text"),
        *[F.col(f"_keep_{c}").alias(c) for c in keep],
    )
