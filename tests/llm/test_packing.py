import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesmart.llm import bins, packing

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def fewest_bins(items, capacity):
    """Smallest number of bins by trying every assignment."""
    items = sorted(items, reverse=True)
    best = len(items)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for k in {r: k for k, r in enumerate(rooms) if r >= items[i]}.values():
            place(i + 1, [r - items[i] * (j == k) for j, r in enumerate(rooms)])
        place(i + 1, [*rooms, capacity - items[i]])

    place(0, [])
    return best


@pytest.mark.parametrize("seed", range(30))
def test_plans_hold_everything_and_reach_the_optimum(seed):
    rng = random.Random(seed)
    items = [rng.randint(1, 30) for _ in range(11)]
    counts = {s: items.count(s) for s in items}
    for plan in (bins.best_fit(counts, 30), bins.complete(counts, 30)):
        assert all(sum(s * n for s, n in items) <= 30 for _, items in plan)
        assert {s: sum(t * n for t, items in plan for x, n in items if x == s) for s in counts} == counts
    fewest = fewest_bins(items, 30)
    assert bins.lower_bound(counts, 30) <= fewest == sum(t for t, _ in plan)


def test_a_hundred_million_documents_are_planned_by_their_lengths():
    rng = random.Random(3)
    counts = {s: rng.randint(1, 100_000) for s in range(1, 2049)}
    used = sum(t for t, _ in bins.complete(counts, 2048))
    assert used <= bins.lower_bound(counts, 2048) * 1.003 + 1


def test_ids_equal_the_tokenizers_library():
    with open(FILE, encoding="utf-8") as f:
        encode = packing.encoder(f.read())
    slow = Tokenizer.from_file(FILE)
    for text in ["", "a", " a  b\n\n c \t", "It's I'LL 12345 ½ é漢字  x", "x<|endoftext|> y<|endoftext|>", "  ", "\r\n\x0b\x1c!?! ", "👩‍👩‍👧 ok"]:
        assert list(encode(text)) == slow.encode(text, add_special_tokens=False).ids


def test_pieces_rebuild_their_documents(spark):
    texts = ["word " * n for n in (0, 1, 5, 17, 40, 41, 64, 200)] + [None, "same", "same"]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    docs = docs.union(docs.where("doc_id = 2"))
    slow = Tokenizer.from_file(FILE)
    rows = packing.pack(docs, FILE, room=20).collect()
    for i, text in enumerate(texts):
        ids = [*slow.encode(text or "", add_special_tokens=False).ids, 0]
        mine = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i})
        assert [m[1] for m in mine] == [sum(m[2] for m in mine[:k]) for k in range(len(mine))]
        assert sum(m[2] for m in mine) == len(ids) and all(m[2] == 20 for m in mine[1:])
        assert all(zlib.crc32(np.array(ids[s : s + n], dtype="<u4")) == c for _, s, n, c in mine)
    assert sum(r.doc_id == 2 for r in rows) == 2
    for sequence in {r.sequence_id for r in rows}:
        held = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= 20
    assert packing.pack(docs.limit(0), FILE).count() == 0


def test_sequences_follow_the_stored_order_and_hold_all_ids(spark, tmp_path):
    rng = random.Random(5)
    texts = ["word " * rng.choice([0, 1, 4, 9, 19, 30, 70]) + str(i) for i in range(300)]
    texts[7], texts[8] = None, ""
    rows = [(None if i == 9 else i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    docs.orderBy("doc_id").write.option("maxRecordsPerFile", 40).parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    packed = packing.pack_in_order(stored, FILE, room=20, span=64)
    slow = Tokenizer.from_file(FILE)
    want = {None if i == 9 else i: [*slow.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    found = {i: [] for i in want}
    for s in sorted(packing.sequences(packed).collect(), key=lambda s: s.sequence_id):
        assert len(s.ids) <= 20 and s.offsets[0] == 0
        for i, a, b in zip(s.doc_ids, s.offsets, [*s.offsets[1:], len(s.ids)], strict=True):
            found[i].append((s.sequence_id, s.ids[a:b]))
    places = {i: p for p, i in enumerate([None, *(i for i in range(300) if i != 9)])}
    spans = [set(), set(), set(), set(), set()]
    pieces = {i: [] for i in want}
    for r in packed.collect():
        pieces[r.doc_id].append((r.piece, r.ids))
        spans[places[r.doc_id] // 64].add(r.sequence_id)
    assert {i: [x for _, ids in sorted(p) for x in ids] for i, p in pieces.items()} == want
    assert {i: sorted(ids for _, ids in p) for i, p in found.items()} == {i: sorted(ids for _, ids in p) for i, p in pieces.items()}
    assert all(max(a) < min(b) for a, b in zip(spans, spans[1:], strict=False))
    for k, numbers in enumerate(spans):
        lengths = [len(ids) for i, p in pieces.items() if places[i] // 64 == k for _, ids in p]
        assert len(numbers) <= bins.lower_bound({n: lengths.count(n) for n in lengths}, 20) + 1
    stored.limit(0).write.parquet(str(tmp_path / "none"))
    assert packing.pack_in_order(spark.read.parquet(str(tmp_path / "none")), FILE).count() == 0
