"""Operators that judge, cut or place whole texts, compared with plain loops over small invented rows."""

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm import decontamination, fingerprints, packing, quality_classifier, sharding, shared, suffix_dedup, toxicity

SCHEMA = "doc_id long, text string, start string, size string"


def frame(spark, rows):
    """Rows with extra columns whose names the operators use too."""
    return spark.createDataFrame([(i, t, "a", "b") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("abcdeéß"), rng.integers(1, 8)))
    passages = [" ".join(word() for _ in range(40)) for _ in range(4)]
    out = [(1000, None), (1001, ""), (1002, " "), (1003, "x" * 300), (1004, "x" * 120), (1005, passages[0]), (1006, passages[0])]
    for i in range(60):
        parts = [" ".join(word() for _ in range(rng.integers(1, 80))) for _ in range(3)]
        out.append((i, " ".join([parts[0], passages[rng.integers(0, 4)][rng.integers(0, 30) :], parts[1], parts[2]])))
    return out


def test_repeats_equal_a_search_for_every_string(spark, rows):
    got = {r.doc_id: r for r in suffix_dedup.drop_repeats(frame(spark, rows)).collect()}
    seen: set[bytes] = set()
    for i, text in sorted(rows):
        data = (text or "").encode()
        strings = [data[a : a + 50] for a in range(len(data) - 49)]
        gone = {b for a, s in enumerate(strings) if s in seen for b in range(a, a + 50)}
        seen.update(strings)
        kept = bytes(c for b, c in enumerate(data) if b not in gone)
        assert (got[i].n_bytes, got[i].kept_sha256) == (len(data), hashlib.sha256(kept).hexdigest())
        assert {b for s in got[i].removed for b in range(s.start, s.end)} == gone
        assert len(got[i].text) <= len(kept)
    assert suffix_dedup.drop_repeats(frame(spark, [])).collect() == []


def around_one_passage(n):
    """Invented texts that differ in all but one passage, as bytes beside it do in real ones."""
    rng = np.random.default_rng(4)
    word = lambda size: "".join(rng.choice(list("abcdefghij "), size))
    passage = word(120)
    return [(i, word(60) + passage[i % 3 :] + word(60)) for i in rng.permutation(n).tolist()]


def test_a_passage_of_many_documents_is_cut_from_all_but_the_first(spark):
    rows = around_one_passage(suffix_dedup.HOLDERS + 500)
    got = {r.doc_id: r.removed for r in suffix_dedup.drop_repeats(frame(spark, rows)).collect()}
    seen: set[str] = set()
    for i, text in sorted(rows):
        strings = [text[a : a + 50] for a in range(len(text) - 49)]
        assert {b for s in got[i] for b in range(s.start, s.end)} == {b for a, s in enumerate(strings) if s in seen for b in range(a, a + 50)}
        seen.update(strings)


def test_edges_of_a_common_passage_spread_over_all_buckets():
    rows, buckets = around_one_passage(500), 64
    texts = pa.array([t for _, t in rows])
    anchors, text, *_ = suffix_dedup.stretches(texts, 50)
    anchors = np.array([a for a in np.unique(anchors) if len(np.unique(text[anchors == a])) > 1])
    labels = shared.label(shared.bucket_of(anchors, buckets), anchors & np.uint64(0xFFFFFFFF)) | np.uint64(255 << 56)  # held by 60,000 texts or more
    docs = pa.table({"row": range(500), "block": [0] * 500, "id": [i for i, _ in rows], "text": texts})
    sent = suffix_dedup._send(50, buckets, docs, pa.table({"shared": [labels.tobytes()]})).to_pandas().dropna(subset="data")
    sizes = sent["data"].map(len).groupby(sent["bucket"]).sum()
    assert len(sizes) == buckets and sizes.max() < 3 * sizes.mean()


@pytest.mark.parametrize("n", [0, 1, 2, 7, 64, 501])
def test_previous_smaller_equals_a_search(n):
    x = np.random.default_rng(n).integers(0, 40, n)
    want = [max((j for j in range(i) if x[j] < x[i]), default=-1) for i in range(n)]
    assert suffix_dedup.previous_smaller(x).tolist() == want


def test_previous_factors_equal_a_comparison_of_all_suffixes():
    rng = np.random.default_rng(3)
    data = b"".join(bytes(rng.choice(list(b"ab"), 9)) * int(rng.integers(1, 5)) for _ in range(40))
    starts = np.arange(len(data) - 29)
    ids = np.sort(rng.integers(0, 25, len(starts)))[::-1].copy()
    got = suffix_dedup.previous_factors(np.frombuffer(data, np.uint8), starts, ids, 30)
    for i in starts:
        shared = [len(os.path.commonprefix([data[i : i + 30], data[j : j + 30]])) for j in starts if ids[j] < ids[i]]
        longest = max(shared, default=0)
        assert got[i] == longest if longest >= 8 else got[i] <= longest


def test_rows_of_one_id_do_not_remove_each_other(spark):
    text = "0123456789" * 3 + "abcdefghijklmnopqrstuvwxyz"
    got = suffix_dedup.drop_repeats(frame(spark, [(1, text), (1, text), (2, text)])).orderBy("doc_id").collect()
    assert [r.text for r in got] == [text, text, ""]


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


@pytest.mark.parametrize("query_bytes", [decontamination.QUERY_BYTES, 300])
def test_phrases_equal_a_search_word_by_word(spark, monkeypatch, rows, query_bytes):
    monkeypatch.setattr(decontamination, "QUERY_BYTES", query_bytes)  # a small limit splits the benchmark into blocks
    items = [(1, rows[7][1][20:200].upper()), (2, rows[8][1]), (3, "a b"), (4, None), (5, ""), (5, rows[9][1][:90]), (None, "zz zz")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_phrases(frame(spark, rows), benchmark).select("doc_id", "n_words", decontamination.covered(F.col("matches")), F.array_distinct("matches.item"))
    got = {r[0]: (r[1], r[2], sorted(r[3])) for r in got.collect()}
    windows = [(str(i), w[a : a + 10]) for i, t in items if (w := words_of(t)) for a in range(max(1, len(w) - 9))]
    for i, text in rows:
        words, hit, found = words_of(text), set(), set()
        for item, window in windows:
            for a in range(len(words) - len(window) + 1):
                if words[a : a + len(window)] == window:
                    hit.update(range(a, a + len(window)))
                    found.add(item)
        assert got[i] == (len(words), len(hit), sorted(found))


def test_pipeline_drops_documents_with_a_short_item_whole(spark, scratch):
    """Invented items of 8, 7, 2 and 12 words."""
    items = ["Which Émile wrote the 3 books named here?", "one two three four five six seven", "no no", "a b c d e f g h i j k l"]
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = [f"so: {items[0]} yes", "which Émile wrote the 3 books named", items[1], "no " * 12, "x b c d e f g h i j k", "a b c d e f g h i", None]
    docs = spark.createDataFrame([(i, t, "en", "web", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    left = lambda **kw: sorted(r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, scratch, **kw).collect())
    assert left() == [1, 5, 6] and left(least_words=8) == [1, 2, 3, 5, 6]


def test_proximity_finds_words_in_any_order(spark):
    docs = frame(spark, [(1, "one red two green three blue"), (2, "blue then green and red"), (3, "red " + "far " * 20 + "green blue"), (4, "red green"), (5, "blue")])
    benchmark = spark.createDataFrame([("x", "Red green blue")], "item_id string, text string")
    found = {r.doc_id: [tuple(m) for m in r.matches] for r in decontamination.find_phrases(docs, benchmark, within=6).collect()}
    assert found == {1: [("x", 1, 6)], 2: [("x", 0, 5)], 3: [], 4: [], 5: []}


def test_packing_round_trip(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = [*rows, (2000, "long text " * 3000), (2000, "long text " * 3000)]
    pieces = packing.pack(frame(spark, rows), path, window=128).toPandas()
    ids = {i: np.array([*packing.encoder(path).encode_ordinary(t or ""), 0], "<u4") for i, t in rows}
    for p in pieces.itertuples():
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length]) and p.doc_tokens == len(ids[p.doc_id])
    copies = {i: sum(j == i for j, _ in rows) for i in ids}
    assert pieces.groupby("doc_id").length.sum().to_dict() == {i: len(x) * copies[i] for i, x in ids.items()}
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window.offset.tolist() == [0, *window.length.cumsum()[:-1]] and window.length.sum() <= 128
    assert packing.pack(frame(spark, []), path).collect() == []


def test_packed_ids_equal_those_of_the_json_tokenizer(rows):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    own, other = packing.encoder(f"{folder}/byte_bpe_50k.tiktoken"), Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for text in [*(t for _, t in rows if t), "a <|endoftext|>b", "<|endoftext|><|endoftext|> <|endof", "  \n\n x<|endoftext|>  "]:
        assert own.encode(text, allowed_special="all") == other.encode(text, add_special_tokens=False).ids


def test_a_stored_index_answers_later_searches(spark, rows, scratch):
    decontamination.positional_index(frame(spark, rows)).write.parquet(f"{scratch}/index")
    benchmark = spark.createDataFrame([(1, rows[7][1][20:200])], "item_id long, text string")
    found = decontamination.search(spark.read.parquet(f"{scratch}/index"), benchmark).collect()
    assert sorted(map(str, found)) == sorted(str(r).replace("doc_id=", "id=") for r in decontamination.find_phrases(frame(spark, rows), benchmark).collect())
    assert any(r.matches for r in found)


def test_short_insults_count_as_whole_words(spark):
    """Invented texts: toxic ones hold a made-up insult of three letters."""
    rng = np.random.default_rng(6)
    plain = lambda: " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(20))
    sample = [f"{plain()} {'Zyx!' if i % 2 else ''} {plain()}" for i in range(100)]
    lexicon = toxicity.fit(sample, np.arange(100) % 2)
    assert list(lexicon.terms) == ["zyx"]
    assert [lexicon.score(t) >= 0.5 for t in ("so zyx zyx", "2yx ZYX", "zyxel", "azyx", "z y x")] == [True, True, False, False, False]


def test_metadata_helps_where_texts_are_alike(spark):
    """Invented rows whose quality depends on the source alone."""
    rng = np.random.default_rng(7)
    rows = [(i, " ".join("".join(rng.choice(list("abcd"), 4)) for _ in range(12)), ["shop", "wiki", None][i % 3]) for i in range(300)]
    labels = np.array([r[2] == "wiki" for r in rows], int)
    model = quality_classifier.fit([r[1] for r in rows], labels, metadata=[[r[2] for r in rows]])
    docs = spark.createDataFrame(rows, "doc_id long, text string, origin string")
    got = {r.doc_id: r.score for r in quality_classifier.quality(docs, model, metadata=("origin",)).collect()}
    assert np.mean([(got[i] >= 0.5) == labels[i] for i in range(300)]) > 0.97


def test_differencing_adds_a_window_when_one_overflows():
    parts = packing.balance([60, 60, 60], 100)  # 180 fit into two windows of 100 only by count
    assert sorted(map(sorted, parts)) == [[0], [1], [2]]


@pytest.mark.parametrize("by", ["rows", "bytes"])
def test_shards_are_balanced_and_gapless(spark, rows, by):
    rows = [*rows, *((5000 + i, "copy of one text") for i in range(90))]  # over half of all rows are one text
    got = sharding.shard(frame(spark, rows), 7, by=by).toPandas()
    assert sorted(got.doc_id) == sorted(i for i, _ in rows)
    sizes = {i: len((t or "").encode()) + 8 for i, t in rows}
    assert all(sizes[r.doc_id] == r.size for r in got.rename(columns={"size": "size_"}).rename(columns={"size_": "size"}).itertuples(index=False))
    for _, own in got.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    counts, loads = got.groupby("shard")["slot"].count(), got.groupby("shard")["size"].sum()
    assert counts.max() - counts.min() <= 1 if by == "rows" else loads.max() - loads.min() <= 2 * max(sizes.values())
    assert sharding.shard(frame(spark, []), 7).collect() == []


def test_toxicity_folds_disguises_and_knows_exceptions(spark):
    lexicon = toxicity.Lexicon({"idiot": 8.0, "trash": 8.0}, cut=0.1)
    texts = ["you idiot", "you 1D10T", "you іdіоt", "you ｉｄｉｏｔ", "id​iot", "a trash can here", "trash!", "videotrash", None, ""]  # invented insults in disguise
    got = toxicity.toxicity(frame(spark, list(enumerate(texts))), lexicon).orderBy("doc_id").collect()
    assert [r.score >= 0.5 for r in got] == [True] * 5 + [False, True, False, False, False]


def test_classifiers_on_held_out_texts(spark):
    """Invented texts: toxic ones hold one of two made-up insults, bad ones are full of signs."""
    rng = np.random.default_rng(2)
    plain = lambda: " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(40))
    labels = rng.integers(0, 2, 400)
    toxic = [f"{plain()} {rng.choice(['zorkling', 'quibbler'])} {plain()}" if y else plain() for y in labels]
    lexicon = toxicity.fit(toxic[:300], labels[:300])
    assert [lexicon.score(t) >= 0.5 for t in toxic[300:]] == [bool(y) for y in labels[300:]]
    bad = [plain() if y else plain().replace(" ", " ## ") for y in labels]
    model = quality_classifier.fit(bad[:300], labels[:300], cut=0.3)
    docs = frame(spark, [*enumerate(bad[300:]), (900, None), (901, "")])
    got = {r.doc_id: r.score for r in quality_classifier.quality(docs, model).collect()}
    assert np.mean([(got[i] >= 0.3) == bool(y) for i, y in enumerate(labels[300:])]) > 0.97 and got[900] == got[901]


def test_interactions_equal_the_sum_over_pairs():
    rng = np.random.default_rng(1)
    n = quality_classifier.WORDS + quality_classifier.STATISTICS
    model = quality_classifier.FactorisationMachine(0.5, rng.normal(size=n), rng.normal(size=(n, 8)), np.zeros(1), np.ones(1))
    x = quality_classifier.Features(np.array([3, 9, 70]), np.array([0.5, -1.0, 2.0]), np.array([0, 3]))
    pairs = sum(model.vectors[x.index[i]] @ model.vectors[x.index[j]] * x.value[i] * x.value[j] for i in range(3) for j in range(i))
    assert np.isclose(model.logits(x)[0], 0.5 + model.weights[x.index] @ x.value + pairs)


def test_fingerprints_estimate_overlap_and_merge(spark):
    words = [f"w{i}" for i in range(900)]
    rows = [(1, " ".join(words[:600])), (2, " ".join(words[300:])), (3, " ".join(words)), (4, None), (5, " "), (6, "Only Two"), (7, "only two")]
    own = {r.doc_id: r for r in frame(spark, rows).select("doc_id", fingerprints.sketch(F.col("text")).alias("s")).collect()}
    pairs = spark.createDataFrame([(own[a].s, own[b].s) for a, b in [(1, 2), (1, 3), (4, 5), (6, 7), (1, 4)]], "a array<bigint>, b array<bigint>")
    a, b = F.col("a"), F.col("b")
    near = [tuple(r) for r in pairs.select(fingerprints.resemblance(a, b), fingerprints.containment(a, b), fingerprints.distinct_shingles(a)).collect()]
    assert np.allclose([n[0] for n in near], [296 / 896, 596 / 896, 1, 1, 0], atol=0.15)
    assert np.allclose([n[1] for n in near[:2]], [296 / 596, 1], atol=0.25) and abs(near[0][2] - 596) < 200 and near[3][2] == 1
    parts = spark.createDataFrame([("x", own[1].s), ("x", own[2].s), ("y", [])], "k string, sketch array<bigint>")
    merged = {r.k: r.sketch for r in fingerprints.merge_groups(parts, ["k"]).collect()}
    assert merged["y"] == [] and merged["x"] == sorted({*own[1].s, *own[2].s})[: fingerprints.SIZE]
