import os
import random

from salesmart.llm import line_dedup as ld


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line, times):
    for _ in range(times):
        at = rng.randrange(len(line) + 1)
        line = line[:at] + rng.choice(["", "x", "é"]) + line[at + rng.randrange(2) :]
    return line


def test_banded_distance_and_segments_miss_nothing():
    rng = random.Random(6)
    for _ in range(4000):
        a = "".join(rng.choices("abc", k=rng.randrange(1, 15)))
        b = edited(rng, a, rng.randrange(5)) if rng.random() < 0.8 else "".join(rng.choices("abc", k=rng.randrange(1, 15)))
        for limit in (1, 2, 3):
            near = distance(a, b) <= limit
            assert ld.within(a, b, limit) == near, (a, b, limit)
            if near and a and b:
                short, long = sorted((a, b), key=len)
                own = {k for k, _ in ld.own_keys(short, limit)}
                assert own & {k for k, s in ld.lookup_keys(long, limit) if s == len(long) - len(short)}
                assert ((ld.letter_sketch(a) ^ ld.letter_sketch(b)) & 0xFFFFFFFF).bit_count() <= 2 * limit


def test_words_are_hashed_at_once_as_split_finds_them():
    rng = random.Random(4)
    lines = ["".join(rng.choices("ab é\u3000\x85\x1c\t\U0001f600", k=rng.randrange(30))) for _ in range(500)]
    hashes, sizes = ld.word_hashes(lines)
    words = [word for line in lines for word in line.split()]
    assert sizes.tolist() == [len(line.split()) for line in lines]
    assert len(set(zip(words, hashes.tolist(), strict=True))) == len(set(words)) == len(set(hashes.tolist()))


def brute(docs, edits, shortest):
    lines = [(i, p, x) for i, t in sorted(docs) for p, x in enumerate((t or "").split("\n"))]
    seen, out = [], {i: [] for i, _ in docs}
    for i, _, x in lines:
        if not x.strip() or not any(x == y or (min(len(x), len(y)) >= shortest and distance(x, y) <= edits) for y in seen):
            out[i].append(x)
        if x.strip():
            seen.append(x)
    return {i: "\n".join(x) for i, x in out.items()}


def test_removed_lines_match_brute_force(spark):
    rng = random.Random(3)
    base = ["".join(rng.choices("abcdefgh ", k=rng.randrange(3, 25))) for _ in range(25)]
    docs = [(i, "\n".join(edited(rng, rng.choice(base), rng.randrange(3)) for _ in range(5))) for i in range(40)]
    docs += [(100, None), (101, ""), (102, "\n \n"), (103, docs[3][1])]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, near string").repartition(5)
    for edits, shortest in ((1, 0), (2, 0), (2, 12)):
        got = {r.doc_id: r.text for r in ld.remove_repeated_lines(table, edits, shortest).collect()}
        assert got == brute(docs, edits, shortest)
    assert ld.remove_repeated_lines(table.limit(0)).count() == 0


def test_short_lines_of_different_words_stay(spark):
    docs = spark.createDataFrame([(1, "And.\nFor./"), (2, "Und.\nAnd.")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in ld.remove_repeated_lines(docs).collect()} == {1: "And.\nFor./", 2: "Und."}


def test_crowds_from_one_template_match_brute_force(spark):
    rng = random.Random(8)
    frame = "Order {} was shipped to the store on the corner and paid in full"
    lines = [frame.format(rng.randrange(10**4)) for _ in range(500)]
    lines += [edited(rng, rng.choice(lines), 1) for _ in range(60)]
    docs = [(i, "\n".join(lines[i::40])) for i in range(40)]
    got = ld.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), edits=1, shortest=20)
    near = {r.doc_id: r.text for r in got.collect()}

    def one_off(x, y):
        shared = len(os.path.commonprefix([x, y])) + len(os.path.commonprefix([x[::-1], y[::-1]]))
        return abs(len(x) - len(y)) <= 1 and shared >= max(len(x), len(y)) - 1

    seen, out = [], {i: [] for i, _ in docs}
    for i, text in docs:
        for x in text.split("\n"):
            if not any(one_off(x, y) for y in seen):
                out[i].append(x)
            seen.append(x)
    assert near == {i: "\n".join(x) for i, x in out.items()}


def reworded(rng, line, times):
    words = line.split(" ")
    for _ in range(times):
        at = rng.randrange(len(words))
        words[at : at + rng.randrange(2)] = rng.choice([[], ["new"], ["other"]])
    return " ".join(words)


def without_near_lines(docs):
    """All lines that no earlier line equals or is near: one character, or the number of words that the length allows."""
    seen, out = [], {i: [] for i, _ in docs}
    for i, text in docs:
        for x in text.split("\n"):
            words = x.split()

            def near(y, x=x, words=words):
                shorter = min(len(words), len(y.split()))
                allowed = 0 if shorter < 32 else 2 if shorter < 48 else 3
                return distance(words, y.split()) <= allowed or (abs(len(x) - len(y)) < 2 and distance(x, y) < 2)

            if not any(near(y) for y in seen):
                out[i].append(x)
            seen.append(x)
    return {i: "\n".join(x) for i, x in out.items()}


def test_long_lines_may_differ_in_more_words_the_longer_they_are(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choices(["ab", "cd", "ef", "gh", "ij", "kl"], k=k)) for k in (20, 31, 32, 33, 47, 48, 49, 90) for _ in range(2)]
    docs = [(i, "\n".join(reworded(rng, rng.choice(base), rng.randrange(5)) for _ in range(4))) for i in range(45)]
    docs += [(90, edited(rng, docs[3][1], 1))]
    got = ld.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(4))
    assert {r.doc_id: r.text for r in got.collect()} == without_near_lines(docs)


def test_crowds_of_long_lines_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ld, "BLOCK", 50)
    rng = random.Random(9)
    frame = " ".join(f"word{i}" for i in range(30))
    lines = [f"{frame} has {rng.randrange(99)} of {rng.randrange(99)}" for _ in range(100)]
    lines += [f"{frame} " + " ".join(rng.choices("abcdefg", k=7)) for _ in range(120)]
    lines += [reworded(rng, rng.choice(lines), 2) for _ in range(20)]
    rng.shuffle(lines)
    docs = [(i, "\n".join(lines[i::30])) for i in range(30)]
    got = ld.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    assert {r.doc_id: r.text for r in got.collect()} == without_near_lines(docs)
