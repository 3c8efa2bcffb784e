"""Whole jobs over small tables made up for these tests, against plain Python."""

import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken

from trawl.llm import bpe, near_vectors, secret_scan, simhash
from trawl.session import ship_code

# The credentials are made up for these tests.
TEXTS = {
    7: None, 3: "", 20: "don't  stop\n\n  ünïcode 中文字 😀👍🏽 \t x=1234567", 21: "a" * 3000 + " end", 4: "same words here", 5: "same words here",
    31: "API_KEY: 'abc123def' Password=short token = longenough", 32: "AKIA" + "B2" * 9 + " AKIAshort " + "0123456789abcdef" * 2, 33: "é secret=" + "0a" * 15,
}
SCHEMA = "doc_id long, text string, lang string, source string"


def digest(value):
    return hashlib.sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    ship_code()
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, t, "en", "s") for i, t in TEXTS.items()], SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


def test_token_digests_equal_the_public_encoder(spark, folder):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    public = tiktoken.Encoding("public", pat_str=bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    rows = {r.doc_id: r for r in bpe.token_digests(spark, folder).collect()}
    assert rows.keys() == TEXTS.keys()
    for i, text in TEXTS.items():
        ids = public.encode_ordinary(text or "")
        at, starts, ends = 0, [], []
        of_byte = [n for n, c in enumerate(text or "") for _ in c.encode()]  # the character that each byte belongs to
        for token in ids:
            size = len(public.decode_single_token_bytes(token))
            starts.append(of_byte[at])
            ends.append(of_byte[at + size - 1] + 1)
            at += size
        want = (i, len(ids), digest(",".join(map(str, ids))), digest(text or ""), digest(",".join(map(str, starts + ends))))
        assert tuple(rows[i]) == want


def test_tokens_stay_with_their_rows(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    docs = spark.range(0, 3 * bpe.SLICE + 7, 1, 1).selectExpr("id", "concat('row ', id, ' é') AS text")  # one batch, several slices
    coded = bpe.encode_texts(docs, ranks).select("id", "text", "tokens.*")
    rows = bpe.decode_ids(coded, ranks).collect()
    assert len(rows) == 3 * bpe.SLICE + 7
    assert all(r.text == f"row {r.id} é" == bytes(r.decoded).decode() and r.ends[-1] == len(r.text) for r in rows)


def test_secret_spans_against_plain_patterns(spark, folder):
    kinds = [("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    rows = {r.doc_id: r for r in secret_scan.secret_spans(spark, folder).collect()}
    assert rows.keys() == TEXTS.keys()
    for i, text in TEXTS.items():
        found = [[(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[group]) >= least] for k, (kind, pattern, group, least) in enumerate(kinds)]
        spans = [said for *_, said in sorted(sum(found, []))]
        r = rows[i]
        assert [r.n_assign, r.n_access, r.n_hex] == list(map(len, found)) and r.base_sha256 == digest(",".join(spans))
        assert set(spans) <= set(r.spans.split(",")) | {""}
    assert sum(r.n_assign for r in rows.values()) == 3


@pytest.mark.parametrize("owners,repositories,verdict", [(4, 1, "example"), (2, 4, "example"), (1, 9, "live"), (3, 2, "live")])
def test_verdicts_follow_owners_and_repositories(spark, owners, repositories, verdict):
    key = "AKIA" + "Q7ZK2MX9TB4WHC6R"
    docs = spark.createDataFrame([(o * 10 + r, f"{key} {o} {r}", f"lang{r}", f"owner{o}") for o in range(owners) for r in range(repositories)], SCHEMA)
    judged = secret_scan.judge_secrets(docs)[1].selectExpr("inline(judged)").select("owners", "repositories", "verdict").distinct().collect()
    assert list(map(tuple, judged)) == [(owners, owners * repositories, verdict)]


def test_edited_texts_and_their_fingerprints(spark, folder):
    rows = {r.doc_id: r for r in simhash.fingerprint_edits(spark, folder).collect()}
    ids = sorted(TEXTS)
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text, following = TEXTS[i] or "", TEXTS[after] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), digest(edited))
        assert rows[i].near_next == pytest.approx(1 - (int(rows[i].fingerprint, 16) ^ int(rows[after].fingerprint, 16)).bit_count() / 64)
    assert rows[4].fingerprint == rows[5].fingerprint != rows[20].fingerprint


def test_components_of_near_vectors(spark, tmp_path):
    r = np.random.default_rng(5)
    centres = r.normal(size=(6, 16))
    vectors = [(int(i), (centres[i % 6] + r.normal(size=16) * 0.22).tolist()) for i in r.permutation(90)] + [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16)]
    spark.createDataFrame([(i, v, 0) for i, v in vectors], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    usable = {i: np.float32(v).astype(float) for i, v in vectors if i < 200}
    near = {i: {j for j, w in usable.items() if j != i and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.95} for i, v in usable.items()}
    group = {i: i for i, _ in vectors}
    for _ in usable:  # the smallest id spreads along the links
        group |= {i: min([group[i], *(group[j] for j in near[i])]) for i in usable}
    want = sorted((i, len(near.get(i, ())), group[i], group[i] == i) for i, _ in vectors)
    assert 0 < sum(n for _, n, *_ in want) and len({g for *_, g, _ in want}) > 9
    assert sorted(tuple(r) for r in near_vectors.near_vectors(spark, str(tmp_path)).select("vec_id", "n_links", "component_id", "kept").collect()) == want
