"""Corpus operators on small tables made up for these tests, and held-out accuracy on the given ones."""

import itertools
import math
import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trawl.llm import bpe, language_model, main_text, mixing, near_duplicates, near_vectors, quality, secret_scan, simhash, toxicity
from trawl.llm.components import components
from trawl.llm.labelled_pages import labelled_page
from trawl.session import ship_code

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, very long, repeated and tied rows, with columns named like results."""
    ship_code()
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, None, "en", "a", 0), (2, "", "en", None, 0), (3, long, "en", "a", 1), (4, "same text here", None, "b", 2), (5, "same text here", "en", "b", 2), (5, "same text here", "en", "b", 2), (None, "no id é🙂", "en", "a", 3)]
    return spark.createDataFrame(rows, SCHEMA).withColumns({"score": F.lit("x"), "size": F.lit("y"), "tokens": F.lit("z")})


def test_classifiers_on_held_out_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    for job, label, least in ((quality.quality_scores, "quality", 0.98), (toxicity.toxicity_scores, "toxic", 0.95)):
        rows = job(spark, folder).join(labels, "doc_id").where("held_out")
        assert rows.where(F.col("predicted") == F.col(label)).count() >= least * rows.count()


def test_classifiers_take_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(4, 1, 0), (None, 1, 1), (7, None, None)], "doc_id long, quality int, toxic int")
    assert quality.score_quality(odd_docs, quality.train_quality(odd_docs, labels)).where("score between 0 and 1").count() == 7
    assert toxicity.score_toxicity(odd_docs, toxicity.train_toxicity(odd_docs, labels)).where("score between 0 and 1").count() == 7


def test_maximal_segments_against_all_segments():
    r = random.Random(1)
    for _ in range(200):
        scores = [r.choice([-1.0, 3.0, -1.0, 0.5]) for _ in range(12)]
        hits = [(i, s) for i, s in enumerate(scores) if s > 0]
        best = max((sum(scores[a:b]) for a in range(12) for b in range(a + 1, 13)), default=0)
        found = toxicity.maximal_segments(hits, gap=1.0)
        assert max((s for *_, s in found), default=0) == pytest.approx(max(best, 0))


def test_secrets_and_redaction(spark):
    ship_code()  # the credentials are made up for this test
    key, own = "AKIA" + "Q7" * 8, "token = 'a8f3kq92mz'"
    rows = [(i, f"é {key} end", "en", f"s{i}", 0) for i in range(5)] + [(9, own, "en", "s9", 0), (10, None, "en", "s9", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    texts = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert texts[0] == f"é {key} end" and texts[9] == "[secret]'" and texts[10] is None
    assert [(v["kind"], v["start"]) for v in secret_scan.find_values("secret=token:abcdefgh")] == []


def test_bare_tokens_never_overlap_named_secrets():
    r = random.Random(5)  # the credentials are made up for this test
    parts = ["token=", "a8f3kq92mzQQ77abcdefgh1", "0123456789abcdef01234567", " ", "AKIA" + "Q7" * 8, "-", "word"]
    for _ in range(300):
        text = "".join(r.choice(parts) for _ in range(30))
        found = secret_scan.find_values(text)
        named = [(v["start"], v["end"]) for v in found if v["kind"] != "bare"]
        want = [m.span() for m in secret_scan.BARE.finditer(text) if secret_scan.looks_random(m[0]) and all(b <= m.start() or m.end() <= a for a, b in named)]
        assert [(v["start"], v["end"]) for v in found if v["kind"] == "bare"] == want


def test_mix_of_repeated_rows_is_repeatable(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "a", 0)] * 9 + [(2, "c d e", "en", "b", 0)], SCHEMA)
    first, again = ([tuple(r) for r in mixing.apply_mix(d).collect()] for d in (docs, docs.repartition(5)))
    assert first == again


def test_mix_targets_and_passes(spark, odd_docs):
    assert mixing.resolve_targets([(100, 1), (10, 2), (10, 3)]) == [60.0, 30.0, 30.0]
    docs = spark.createDataFrame([(i, "a b c", "en", "big" if i < 300 else "rare", 0) for i in range(330)], SCHEMA)
    plan = mixing.mix_sources(docs).groupBy("source").agg(F.sum("taken").alias("n"), F.max("target").alias("t"), F.max(F.col("taken") / F.col("size")).alias("m")).collect()
    assert all(abs(r.n - r.t) <= 3 and r.m <= 3 for r in plan)
    assert mixing.mix_sources(odd_docs).count() == 7 and mixing.apply_mix(odd_docs).columns == odd_docs.columns


def test_bpe_round_trip_and_offsets(spark, odd_docs):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    coded = bpe.encode_texts(odd_docs, ranks).withColumn("ids", F.col("tokens.ids"))
    for r in bpe.decode_ids(coded, ranks).collect():
        assert bytes(r.decoded).decode() == (r.text or "")
        assert not r.text or (r.tokens.starts[0] == 0 and r.tokens.ends[-1] == len(r.text))


def test_near_duplicates_against_all_pairs(spark, odd_docs):
    r = random.Random(2)
    base = [[f"v{r.randrange(5000)}" for _ in range(200)] for _ in range(15)]
    texts = [" ".join(w if r.random() > 0.01 else "edit" for w in b) for b in base for _ in range(6)]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {x.doc_id: x.class_id for x in near_duplicates.near_duplicate_classes(docs).collect()}
    runs = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    for i, a in enumerate(runs):
        for j in range(i):
            assert len(a & runs[j]) / len(a | runs[j]) < 0.8 or got[i] == got[j]
            assert i // 6 == j // 6 or got[i] != got[j]
    assert near_duplicates.drop_near_duplicates(odd_docs).count() == 4


def classes_by_all_pairs(texts):
    """Smallest index reachable from each text over pairs that are similar by full alignment."""
    shingles = [near_duplicates.labelled_shingles(near_duplicates.WordHashes().of(t)) for t in texts]
    first = list(range(len(texts)))
    for i, a in enumerate(shingles):
        for j in range(i):
            if first[i] != first[j] and near_duplicates.aligned_similarity(a, shingles[j]) >= near_duplicates.SIMILARITY:
                low, high = sorted((first[i], first[j]))
                first = [low if f == high else f for f in first]
    return first


def test_similar_texts_among_many_with_a_shared_passage(spark):
    ship_code()
    r = random.Random(6)
    words = lambda n: [f"v{r.randrange(10**6)}" for _ in range(n)]
    passage = words(300)
    texts = [passage + words(40) for _ in range(100)]
    texts += [t[:-32] + words(32) for t in texts[:1]]
    texts = [" ".join(t) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {x.doc_id: x.class_id for x in near_duplicates.near_duplicate_classes(docs).collect()}
    want = classes_by_all_pairs(texts)
    assert len(set(want)) == 100 and [got[i] for i in range(len(texts))] == want


def test_text_similar_to_one_edited_copy_only(spark):
    ship_code()
    r = random.Random(7)
    words = lambda n: [f"v{r.randrange(10**6)}" for _ in range(n)]
    original = words(400)
    copies = [original[:10 * k] + words(32) + original[10 * k + 32:] for k in range(30)]
    further = [c[:-34] + words(34) for c in copies]
    texts = [" ".join(t) for t in [original, *copies, *further]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {x.doc_id: x.class_id for x in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [got[i] for i in range(len(texts))] == classes_by_all_pairs(texts) == [0] * len(texts)


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 20)] + [(40, 30), (30, 50), (7, 7)], "a long, b long")
    got = dict(map(tuple, components(links).collect()))
    assert {got[i] for i in range(1, 21)} == {1} and {got[i] for i in (30, 40, 50)} == {30}


def test_simhash_neighbours_and_radius(spark):
    docs = spark.createDataFrame([(i * 3, f"t{i}") for i in range(100)], "doc_id long, text string")
    after = {r.doc_id: r._next for r in simhash.with_neighbours(docs).where("not _guest").collect()}
    assert after == {i * 3: f"t{(i + 1) % 100}" for i in range(100)}
    r = random.Random(3)
    base = [r.getrandbits(63) for _ in range(30)]
    prints = base + [b ^ (1 << r.randrange(60)) ^ (1 << r.randrange(60)) for b in base] + [b ^ 31 for b in base]
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    want = {(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 3}
    assert {(x.query, x.fingerprint) for x in simhash.find_within(df, df).collect()} == want


def test_language_model(spark, odd_docs):
    got = language_model.score_texts(odd_docs, odd_docs).collect()
    assert len(got) == 7 and all(r.score < 0.001 and r.n_known == r.n_tokens and r.train_tokens == got[0].train_tokens for r in got)


def test_tokens_of_many_texts_at_once():
    # made up for this test: blanks of all kinds, separators that are no blanks, bytes that are not valid UTF-8
    texts = [None, b"", b" \t ", b"\x1c A\x1d", b"\x0b\x0cA\r\nb ", b"\xff\xfe A", b"\xc2\xa0x\xc2\x85 Y", b"a\x00B", "É Ä".encode(), b"A  b"]
    want = [[*(t or b"").lower().split(), b""] for t in texts]
    for start in (0, 3):
        words, bounds = language_model.tokens(pa.array(texts, pa.binary())[start:])
        assert [words[a:b].to_pylist() for a, b in itertools.pairwise(bounds.tolist())] == want[start:]


def test_language_model_counts_rare_words_as_frequent_ones(spark, monkeypatch):
    ship_code()
    r = random.Random(4)
    texts = [" ".join(r.choice(["the", "The", "of", f"w{r.randrange(30)}", f"É{r.randrange(9)}"]) for _ in range(r.randrange(40))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t in enumerate([*texts, None])}
    counts = Counter(w for i in range(200) for w in tokens[i])
    unit = math.log10(counts.total() + len(counts) + 1)
    for share in (0.0, 0.05):  # all words are frequent; few are
        monkeypatch.setattr(language_model, "FREQUENT_SHARE", share)
        rows = {x.doc_id: x for x in language_model.score_texts(docs, docs.where("doc_id < 200")).collect()}
        assert rows.keys() == tokens.keys()
        for i, words in tokens.items():
            assert (rows[i].n_tokens, rows[i].n_known) == (len(words), sum(w in counts for w in words))
            assert math.isclose(rows[i].base_score, sum(math.log10(counts[w] + 1) - unit for w in words), abs_tol=1e-6)


def test_language_model_learns_order_from_every_text(spark):
    ship_code()
    r = random.Random(8)
    ordered = ["a b " * 15 + f"z{i}" for i in range(6)]
    texts = [" ".join(r.choice("ab") for _ in range(31)) for _ in range(6000)] + ordered * 1000
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = language_model.score_texts(docs.where("doc_id between 6000 and 6005"), docs).collect()
    assert len(got) == 6 and min(x.score - x.base_score for x in got) > 5


def test_main_text_on_unseen_pages(spark):
    model = main_text.train([main_text.labelled_blocks(labelled_page(s)) for s in range(300)])
    pages = [main_text.labelled_blocks(labelled_page(s)) for s in range(5000, 5100)]
    right = [a == b for page, labels in pages for a, b in zip(model.label(page, {}), labels, strict=True)]
    assert np.mean(right) > 0.97
    ship_code()
    html = "<nav><a href=x>Home</a></nav><article><p>One &amp;\n two.<script>x='</p>'</script></p></article>"
    rows = spark.createDataFrame([(html,), (None,), ("<<p",)], "html string")
    assert [r.text for r in main_text.extract_main_text(rows, model).collect()][:2] == ["One & two.", ""]


def test_broken_markup_takes_linear_time():
    texts = lambda page: [b.text for b in main_text.blocks(page)]
    assert texts('<p>One</p><svg width="1"/><p>Two</p><svg><text>no</text></svg><p>Three') == ["One", "Two", "Three"]
    start = time.monotonic()
    for unit in ("<b ", "<b", "<!", "<p class='a' ", "<script ", "<svg/", '<a href="x">y'):
        texts("<p>One</p>" + unit * (1_000_000 // len(unit)))
    assert time.monotonic() - start < 20


def test_near_vectors_against_all_pairs(spark):
    ship_code()
    r = np.random.default_rng(4)
    x = np.repeat(r.standard_normal((40, 16)), 5, axis=0) + 0.08 * r.standard_normal((200, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200, x[0].tolist()), (201, None), (202, [0.0] * 16), (203, [float("nan")] * 16), (204, [1.0])]
    got = {v.vec_id: v.n_links for v in near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    y = np.vstack([x, x[:1]])
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    assert [got[i] for i in range(205)] == [*((y @ y.T >= 0.95).sum(axis=1) - 1).tolist(), 0, 0, 0, 0]


def apart(spark, texts, members):
    """Links between groups of texts; members are ``key``, ``id`` and ``group``."""
    ship_code()
    shingles = {i: near_duplicates.labelled_shingles(near_duplicates.WordHashes().of(t)) for i, t in texts.items()}
    signs = [(i, bytearray(near_duplicates.signature(s)), bytearray(s.tobytes())) for i, s in shingles.items()]
    found = near_duplicates.links_apart(spark.createDataFrame(members, "key long, id long, group long"), spark.createDataFrame(signs, "id long, signature binary, shingles binary"))
    return [tuple(r) for r in found.collect()]


def test_buckets_with_the_same_texts_are_searched_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2_000)  # spreads the buckets over several tasks
    texts = {i: " ".join([*(f"w{n}" for n in range(300)), f"end{i}"]) for i in range(3)}
    links = apart(spark, texts, [(key, i, i) for key in range(14) for i in range(3)])
    assert len(links) == 2 and {i for link in links for i in link} == {0, 1, 2}


@pytest.mark.parametrize("size", [700, 3_000, 500_000])
def test_blocks_of_a_bucket_miss_no_link(spark, monkeypatch, size):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", size)
    texts = {i: " ".join([*(f"{i % 4} {n}" for n in range(100)), f"end{i}"]) for i in range(16)}  # four families
    members = [(key, i, 0 if i in (0, 4, 8) else i) for key, some in ((1, range(16)), (2, range(8)), (3, (0, 4)), (4, (0, 1))) for i in some]
    group = {i: 0 if i in (0, 4, 8) else i for i in texts}
    for a, b in apart(spark, texts, members):
        assert a % 4 == b % 4
        group = {i: group[a] if g == group[b] else g for i, g in group.items()}
    assert len(set(group.values())) == 4


def test_leaves_are_cut_only_beyond_what_two_blocks_hold(spark):
    sizes = spark.createDataFrame([(1,), (2_001,), (4_000,), (4_001,)], "n long")
    assert [r.blocks for r in sizes.select(near_vectors.leaf_blocks(F.col("n")).alias("blocks")).collect()] == [1, 1, 1, 3]


def test_near_vectors_are_the_same_in_blocks(spark, monkeypatch):
    r = np.random.default_rng(8)
    rows = [(i, v.tolist()) for i, v in enumerate(r.normal(size=(9, 8))[r.integers(0, 9, 150)] + r.normal(size=(150, 8)) * 0.2)]
    rows += rows[:20] + [(None, rows[0][1]), (900, rows[1][1]), (901, None), (902, []), (903, [0.0] * 8), (904, [None] * 8), (905, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    linked = lambda: sorted(map(str, near_vectors.link_vectors(vectors).collect()))
    whole = linked()
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 12)  # some pairs of blocks are empty or have no links
    assert linked() == whole
    assert sum("n_links=0," in row for row in whole) < 100


def test_near_vectors_of_several_lengths(spark):
    r = np.random.default_rng(5)
    x = [r.standard_normal(n) for n in (8, 8, 16)]
    vectors = [x[i % 3] + 0.001 * i * np.eye(len(x[i % 3]))[0] for i in range(30)] + [r.standard_normal(24)]
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {v.vec_id: (v.n_links, v.component_id, v.kept) for v in near_vectors.link_vectors(docs).collect()}
    assert got == {i: (9, i % 3, i < 3) for i in range(30)} | {30: (0, 30, True)}


def test_pipeline_keeps_columns(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, odd).columns == docs.columns, name
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_stages_keep_columns_with_any_name(spark, odd_docs):
    # the credential is made up for this test
    extra = {name: F.concat(F.lit(name), F.coalesce(F.col("doc_id"), F.lit(0)).cast("string")) for name in ("_key", "_row", "_hash", "_spans", "_position", "_source")}
    docs = odd_docs.withColumn("text", F.concat("text", F.lit(" password = hunter2hunter2"))).withColumns(extra)
    for stage in (secret_scan.redact_secrets, mixing.apply_mix, near_duplicates.drop_near_duplicates):
        found = stage(docs)
        assert found.columns == docs.columns
        rows = found.collect()
        assert rows and all(r[name] == f"{name}{r.doc_id or 0}" for r in rows for name in extra)


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    ranks = {bytes([i]): i for i in range(256)}
    jobs = [near_duplicates.drop_near_duplicates, secret_scan.redact_secrets, mixing.apply_mix, simhash.with_neighbours, lambda d: bpe.encode_texts(d, ranks), lambda d: language_model.score_texts(d, d)]
    assert [job(none).count() for job in jobs] == [0] * len(jobs)
    assert near_vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
