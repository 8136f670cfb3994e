"""Token counts, Merkle manifests and vector codes, compared with plain loops over small invented rows."""

import hashlib
import os
import zlib

import numpy as np
import pytest

from salesmart.llm import merkle, queries, token_counts, vector_codes

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS = "vec_id long, embedding array<float>, label int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents():
    """Invented texts: empty and missing ones, repeated rows, one very long, special strings."""
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("abcXYZéß中0'"), rng.integers(1, 9)))
    rows = [(i, " ".join(word() for _ in range(rng.integers(0, 30))), ["de", "en", None, "é"][i % 4], "s", 5) for i in range(90)]
    rows += [(200 + i, "Same", "en", None, None) for i in range(700)]
    rows += [(1000, None, "xx", "s", 1), (1001, "A<|endoftext|>b \n\n c", "en", "s", None), (1001, "A<|endoftext|>b \n\n c", "en", "s", None)]
    return [*rows, (1002, "  ".join([" ".join(word() for _ in range(9000)), "x" * 70_000, " ".join(word() for _ in range(9000))]), "en", "s", 3)]


def stored(spark, rows, schema, scratch, table):
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{table}.parquet")
    return scratch


def climb(digests):
    """The root of a list of digests, and each one's siblings to the left and right on every level."""
    paths, level, at = [[] for _ in digests], digests, list(range(len(digests)))
    while len(level) > 1:
        for path, i in zip(paths, at, strict=True):
            run = i // 8 * 8
            path.append(("".join(level[run:i]), "".join(level[i + 1 : run + 8])))
        at = [i // 8 for i in at]
        level = [sha("".join(level[i : i + 8])) for i in range(0, len(level), 8)]
    return level[0], paths


def leaf(row, text):
    values = (row[0], row[3], row[2], row[4], text)
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def test_manifest_equals_a_tree_built_in_lists(spark, documents, scratch):
    groups = {}
    for row in documents:
        groups.setdefault(row[2], []).append((row[0], leaf(row, row[1]), row))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [(sorted(groups[g], key=lambda x: x[:2]), *climb([d for _, d, _ in sorted(groups[g], key=lambda x: x[:2])])) for g in order]
    root, tops = climb([t[1] for t in trees])
    want = []
    for (rows, subroot, paths), top in zip(trees, tops, strict=True):
        for (doc_id, digest, row), path in zip(rows, paths, strict=True):
            spoilt = zlib.crc32(str(doc_id).encode()) % 3 == 0 and row[1] is not None
            node = leaf(row, "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in row[1])) if spoilt else digest
            for left, right in path + top:
                node = sha(left + node + right)
            want.append((doc_id, digest, subroot, root, sha("".join(a + b for a, b in path + top)), node, node == root))
    got = [tuple(r) for r in queries.document_manifest(spark, stored(spark, documents, DOCUMENTS, scratch, "documents")).collect()]
    assert sorted(got) == sorted(want)
    assert {w[-1] for w in want} == {True, False}


def test_manifest_of_one_row_and_of_none(spark):
    row = spark.createDataFrame([(7, "g", "aa", "old")], "n int, g string, d string, root string")
    assert [(r.n, r.root, r.subroot, r.path) for r in merkle.manifest(row, "d", "g", "n").collect()] == [(7, "aa", "aa", [])]
    assert merkle.manifest(row.where("false"), "d", "g", "n").collect() == []


def test_a_block_more_than_full_has_another_level(spark):
    digests = [sha(str(i)) for i in range(merkle.BLOCK + 1)]
    rows = spark.createDataFrame([(i, None, d) for i, d in enumerate(digests)], "n int, g string, d string")
    root, paths = climb(digests)
    got = merkle.manifest(rows, "d", "g", "n").orderBy("n").collect()
    assert {r.root for r in got} == {root}
    assert [[(p.left, p.right) for p in r.path] for r in got] == paths


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_those_of_whole_texts(spark, documents, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        whole = Tokenizer.from_file(path)
        count = lambda text: len(whole.encode(text, add_special_tokens=False))
    else:
        from sentencepiece import SentencePieceProcessor

        count = lambda text, model=SentencePieceProcessor(model_file=path): len(model.encode(text))
    docs = spark.createDataFrame(documents, DOCUMENTS)
    got = sorted(tuple(r) for r in token_counts.token_counts(docs, path).collect())
    assert got == sorted((d[0], len((d[1] or "").encode()), count(d[1] or "")) for d in documents)
    assert token_counts.counter(path)[1] is not None  # long texts are cut
    assert token_counts.token_counts(docs.where("false"), path).collect() == []


def test_pieces_are_cut_between_letters_only():
    text = "one two 3 four, five six"
    assert list(token_counts.pieces(text, 0, 5)) == ["one two 3 four, five", " six"]
    assert list(token_counts.pieces(text, 1, 5)) == ["one two 3 four, five", "six"]
    assert list(token_counts.pieces(text, None, 5)) == [text]


def nearest(points, book):
    distance = ((points[:, None] - book[None]) ** 2).sum(2)
    return distance.argmin(1), distance.min(1)


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """Codes, errors and codebooks by measuring every distance in every round."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: (r[0], r[1]))
    points = np.array([[int(np.floor(1024 * x)) for x in r[1]] for r in rows])
    width = points.shape[1] // parts
    own = [points[:, i * width : (i + 1) * width] for i in range(parts)]
    books = [p[:entries].copy() for p in own]
    for _ in range(rounds):
        for p, book in zip(own, books, strict=True):
            chosen, _ = nearest(p, book)
            for e in set(chosen.tolist()):
                book[e] = p[chosen == e].sum(0) // (chosen == e).sum()
    found = [nearest(p, book) for p, book in zip(own, books, strict=True)]
    return [(r[0], [int(f[0][i]) for f in found], int(sum(f[1][i] for f in found)), r[2]) for i, r in enumerate(rows)], books


@pytest.fixture(scope="module")
def embeddings():
    """Invented vectors, a third of them equal, some missing, broken or repeated."""
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in np.float32(rng.normal(0, 0.1, 16))] for _ in range(900)]
    rows = [(i, vectors[i] if i % 3 else vectors[0], i % 5 or None) for i in range(900)]
    return [*rows, (5, vectors[7], 1), (5, vectors[7], 1), (-3, None, 1), (-2, [float("nan")] * 16, 1), (-1, [None] * 16, 2), (-4, [float("inf")] * 16, 2)]


def test_codes_equal_a_search_of_all_entries(spark, embeddings, scratch):
    want, books = plain_codes(embeddings)
    frame = spark.createDataFrame(embeddings, EMBEDDINGS)
    got, found = vector_codes.compress(frame, keep=("label",))
    assert sorted((r.vec_id, r.code, r.error) for r in got.collect()) == sorted(w[:3] for w in want)
    assert all((a == b).all() for a, b in zip(found, books, strict=True))
    by_label = {}
    for _, _, error, label in want:
        by_label[label] = by_label.get(label, 0) + error
    digest = sha(",".join(str(x) for b in books for x in b.ravel().tolist()))
    rows = queries.compressed_embeddings(spark, stored(spark, embeddings, EMBEDDINGS, scratch, "embeddings")).collect()
    assert sorted(tuple(r) for r in rows) == sorted((i, bytes(code).hex(), error, by_label[label], digest) for i, code, error, label in want)


def test_bounds_save_measuring_and_ties_go_to_the_lower_entry():
    rng = np.random.default_rng(2)
    points = rng.integers(-50, 50, (2000, 3))
    part = vector_codes.Part(points[:64].copy())
    state = np.zeros(2000, np.int64), np.zeros((2000, len(part.groups)), np.uint16), np.zeros((2000, len(part.groups)), np.uint8)
    for _ in range(6):
        best = part.assign(points, *state)
        chosen, distance = nearest(points, part.books[-1])
        assert (state[0] == chosen).all() and (best == distance).all()
        counts = np.bincount(chosen, minlength=64)
        sums = np.array([points[chosen == e].sum(0) for e in range(64)])
        part.refine(sums, counts)
    assert (state[2] < 5).mean() > 0.3  # groups not measured again in the last round


def test_vectors_of_odd_lengths_few_and_none(spark):
    frame = spark.createDataFrame([(1, [0.5, 0.25, 1.0]), (2, [0.5]), (3, [9e30, 0.0, 0.0])], "vec_id long, embedding array<double>")
    codes, books = vector_codes.compress(frame, parts=2)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == {1: ([0, 0], 0), 2: ([1, 1], 0), 3: ([2, 1], 0)}
    assert [b.shape for b in books] == [(3, 2), (3, 2)]
    codes, books = vector_codes.compress(frame.where("false"))
    assert codes.collect() == [] and [b.size for b in books] == [0] * 4
