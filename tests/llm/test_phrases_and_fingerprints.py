"""Phrases, fingerprints and vector codes against brute force on small rows made for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelspark.llm import collocations
from panelspark.llm.collocations import mine_collocations, pack_filter, permuted, read_filter, restored
from panelspark.llm.fingerprints import document_fingerprints, fingerprints, fingerprints_after_edits, likeness
from panelspark.llm.vector_codes import compress_vectors, exact_products, largest_component


def invented_texts():
    """Made-up prose with set phrases, marks, line ends, odd spaces and empty rows."""
    rng = random.Random(7)
    vocabulary = {lang: ["".join(rng.choices("abcéßñ ", k=rng.randint(1, 3))) for _ in range(25)] for lang in ("xx", "yy", None)}
    rows = [("xx", None), (None, ""), ("xx", " .,; \n"), ("yy", "One"), ("xx", "go go go go go go go")] * 2
    for lang, words in vocabulary.items():
        fixed = " ".join(rng.choices(words, k=4))
        for _ in range(60):
            text = [rng.choice(words) if rng.random() < 0.8 else fixed for _ in range(rng.randint(1, 60))]
            rows.append((lang, "".join(w + rng.choice([" ", " ", " ", "\t", ", ", "\n", "  ", "."]) for w in text).title()))
    return rows


def counted_phrases(rows, least, top):
    """The definition, with every phrase counted in memory."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts.update((lang or "und", *words[i:i + size]) for i in range(len(words) - size + 1))
    found = {key: a for key, a in counts.items() if len(key) > 2 and a >= least}
    inside = {(key[0], *key[1 + i:1 + i + size]) for key, a in found.items() for size in range(2, len(key) - 1)
              for i in range(len(key) - size) if a >= counts[(key[0], *key[1 + i:1 + i + size])]}
    out = {}
    for key, a in found.items():
        if key not in inside:
            cuts = [(1000 * a * totals[key[0]] // (counts[key[:k + 1]] * counts[(key[0], *key[k + 1:])]), k) for k in range(1, len(key) - 1)]
            score, k = min(cuts)
            row = (-score, -a, " ".join(key[1:]).encode(), a, counts[key[:k + 1]], counts[(key[0], *key[k + 1:])], totals[key[0]])
            out.setdefault(key[0], []).append(row)
    return {(lang, rank, row[2].decode(), *row[3:], -row[0]) for lang, rows in out.items()
            for rank, row in enumerate(sorted(rows)[:top], 1)}


@pytest.mark.parametrize("top", [30, 5000])
def test_collocations_match_counts_of_all_phrases(spark, monkeypatch, top):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 3_000)
    monkeypatch.setattr(collocations, "BUCKET_BYTES", 9_000)
    rows = invented_texts()
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS block", "text AS phrase", "2 AS a")
    expected = counted_phrases(rows, 6, top)
    assert {tuple(r) for r in mine_collocations(docs, least=6, top=top).collect()} == expected
    assert len(expected) > 60


def test_no_collocations_without_text(spark):
    docs = spark.createDataFrame([("xx", None), ("yy", "")], "lang string, text string")
    assert mine_collocations(docs).count() == 0
    assert mine_collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size, width", [(0, 3), (1, 0), (6, 3), (5_000, 21), (5_000, 64)])
def test_filters_lose_nothing(size, width):
    rng = np.random.default_rng(3)
    keys = np.unique(rng.integers(0, 2**width, size, dtype=np.uint64)) if width < 64 else \
        np.unique(rng.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2))
    counts = rng.integers(1, 400, len(keys))
    found, number = read_filter(width, *pack_filter(keys, counts, width))
    assert (found == keys).all() and (number == counts).all()
    if width:
        spread = permuted(keys, width)
        assert (restored(spread, width) == keys).all() and (width == 64 or spread.max(initial=0) < 2**width)


def test_edited_texts_and_their_likeness(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3_000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(20, 700))) for _ in range(80)] + [None, "", "é", "aaaa" * 900, "ab" * 70]
    rows = [(7 * i, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS part", "'x' AS head").repartition(5)
    found = {r.doc_id: r for r in fingerprints_after_edits(docs).collect()}
    assert len(found) == len(rows)
    for i, (doc_id, text) in enumerate(rows):
        text, after, row = text or "", rows[(i + 1) % len(rows)][1] or "", found[doc_id]
        size = len(text) // 4
        edited = text[:len(text) - size] + after[:size]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own, changed, later = map(bytes, fingerprints(pa.array([text, edited, after])))
        assert (row.fingerprint, row.edited_fingerprint) == (own, changed)
        assert (row.near_edited, row.near_next) == (likeness(own, changed), likeness(own, later))
        if i < 79:
            assert row.near_edited > 0.45 and row.near_next < 0.2
    assert likeness(b"", b"") == 1 and found[7 * 80].fingerprint == b""


def test_a_passage_keeps_its_names_wherever_it_stands(spark):
    rng = random.Random(9)
    passage = "".join(rng.choices("abcdefgh ", k=400))
    rows = [(i, "".join(rng.choices("qrstuv ", k=i)) + passage) for i in range(0, 60, 7)]
    found = [bytes(r.fingerprint) for r in document_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert min(likeness(found[0], other) for other in found) > 0.6


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([(3, "some few words")], "doc_id long, text string")
    assert fingerprints_after_edits(docs).first().near_next == 1
    assert fingerprints_after_edits(docs.limit(0)).count() == 0


def test_products_of_wide_integers_are_exact():
    rng = np.random.default_rng(1)
    most = largest_component(16)
    for limit in (3, 2**20, most):
        a, b = rng.integers(-limit, limit + 1, (40, 16)), rng.integers(-limit, limit + 1, (9, 16))
        a[0], b[0] = limit, -limit
        assert exact_products(a, b).tolist() == [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a]


def coded(rows, width, parts=4, rounds=4):
    """The definition in Python integers."""
    each = width // parts
    whole = [(i, [int(np.floor(1024 * x)) for x in v]) for i, v in sorted(rows)]
    books = [[v[p * each:(p + 1) * each] for _, v in whole[:256]] for p in range(parts)]

    def nearest(v, book):
        return min((sum((a - b) ** 2 for a, b in zip(v, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            held = {}
            for _, v in whole:
                own = v[p * each:(p + 1) * each]
                held.setdefault(nearest(own, book)[1], []).append(own)
            for i, group in held.items():
                book[i] = [sum(c) // len(group) for c in zip(*group)]
    out = {}
    for i, v in whole:
        found = [nearest(v[p * each:(p + 1) * each], book) for p, book in enumerate(books)]
        out[i] = (bytes(index for _, index in found), sum(error for error, _ in found))
    return out, books


def test_vector_codes_match_integer_arithmetic(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=8), 2)]) for i in range(420)]
    rows += [(1_000 + i, rows[i][1]) for i in range(30)] + [(2_000, [0.0] * 8), (2_001, [1e5] * 8)]
    odd = [(-3, None), (-2, [None] * 8), (-1, [float("nan")] * 8), (5_000, [float("inf")] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "vec_id % 3 AS label", "1 AS part")
    found, books = compress_vectors(table)
    expected, codebooks = coded(rows, 8)
    assert {r.vec_id: (bytes(r.code), int(r.error)) for r in found.collect()} == expected
    assert [book.tolist() for book in books] == codebooks


def test_vector_codes_of_no_vectors(spark):
    found, books = compress_vectors(spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int"))
    assert found.count() == 0 and [book.size for book in books] == [0] * 4


def test_huge_components_count_as_the_largest_that_fit(spark):
    rows = [(1, [3e38, -3e38, 0.0, 0.0], None), (2, [0.0] * 4, None)]
    found, _ = compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), parts=1, rounds=1)
    assert found.where("error >= 0").count() == 2


def test_a_block_keeps_only_phrases_that_overlap_another():
    ids = np.array([5, -1, 7, 8, -1, -1, 9, -1, 3, 4, 6])
    state = collocations._level(0, ids, ids, 4, 8, 0)["grams"][0].as_py()
    assert collocations.unpacked_numbers(state).tolist() == [7, 8, -1, 3, 4, 6]
