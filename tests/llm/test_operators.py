"""Each operator against a brute-force version on small rows, odd ones included."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabulo.llm import (
    bpe_stream,
    exact_dedup,
    exact_search,
    language_id,
    packing,
    passage_dedup,
    simhash,
    subwords,
    token_files,
    toxicity,
    url_filter,
)

WORDS = "the river runs past old mills and slow green fields where nobody counts the hours of a long day".split()


def prose(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


# Made-up rows: null and empty texts, white space, copies, near copies, a long text, special marks.
TEXTS = [
    None, "", " \n", "Ab", "aB", "Éa", "éa", prose(1, 60), prose(1, 60).upper(), prose(1, 60) + " end", prose(2, 9000),
    "x" * 70 + prose(3, 20), "y" + "x" * 90, "Don't  stop\n\nnow <|endoftext|>  ok", "İΣ ΑΣ é 😀",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "clash", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, keep_id string, digest int").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_duplicates(docs, nothing):
    fold = {i * 3: "".join(c.lower() if c.isascii() else c for c in t or "") for i, t in enumerate(TEXTS)}
    for doc_id, r in by_id(exact_dedup.duplicate_report(docs)).items():
        same = [i for i, t in fold.items() if t == fold[doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(fold[doc_id].encode()).hexdigest()
    left = exact_dedup.drop_duplicates(docs.union(docs.filter("doc_id < 15")))
    assert left.columns == docs.columns and left.count() == len(set(fold.values()))
    assert exact_dedup.duplicate_report(nothing).count() == exact_dedup.drop_duplicates(nothing).count() == 0


def test_url_rules_and_terms():
    judge = url_filter.UrlJudge(url_filter.UrlPolicy()).judge
    assert judge(None)[:4] == ("", "", None, "allow") and judge("a.org/x")[:2] == ("", "")
    assert judge("http://Www.Example.ORG/en/12?x#y")[:4] == ("www.example.org", "/en/12", "example.org/en/1", "block")
    assert judge("http://badexample.org/es/")[2:4] == ("org/", "allow")
    assert judge("http://x.org")[2] is None  # its path doesn't start with a slash
    assert judge("http://casino.net/")[3] == "block" and judge("http://casinos.net/")[3] == "allow"
    assert judge("http://free.net/free")[3] == "allow" and judge("http://free.net/bets")[3] == "block"


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_library(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        file = f.read()
    library, own = Tokenizer.from_str(file), bpe_stream.StreamingBpe(file)
    texts = [t or "" for t in TEXTS] + ["ab" * 6000 + "c", "lol" * 3000 + " a  b"]
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [*own.encode(texts)] == want == [[*own.stream(t)] for t in texts]
    assert [np.frombuffer(i, "<u4").tolist() for i in subwords.library_encoder(file).encode(texts)] == want
    assert ["".join(own.decode(i)) for i in want] == [library.decode(i, skip_special_tokens=False) for i in want]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_long_texts_and_little_memory_change_no_ids(name, monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        file = f.read()
    monkeypatch.setattr(subwords, "BATCH_CHARS", 100)
    monkeypatch.setattr(subwords, "PIECE_MEMORY", 40)
    monkeypatch.setattr(subwords, "WORD_MEMORY", 10)
    texts = [prose(1, 300), prose(2, 5), "a\u00a0b  c <|endoftext|> d\n\nE f, " * 30, "x" * 500, "", prose(1, 300)]
    want = [Tokenizer.from_str(file).encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(i, "<u4").tolist() for i in subwords.library_encoder(file).encode(texts)] == want


def test_a_word_is_encoded_once_whatever_follows_it():
    asked = []
    encoder = subwords.PieceEncoder(lambda texts: asked.extend(texts) or [t.encode() for t in texts])
    texts = ["The day, a day; élan. élan (day) day", "no day."]
    assert [i.decode() for i in encoder.encode(texts)] == texts
    assert asked.count(" day") == asked.count(" élan") == 1
    marked = ["\0 day, \0, day"]
    assert [i.decode() for i in encoder.encode(marked)] == marked


def test_lookahead_suffices_for_random_merge_lists():
    rng = np.random.default_rng(5)
    for _ in range(40):
        tokens, pairs = ["a", "b"], []
        while len(pairs) < 12:
            pair = tuple(rng.choice(tokens, 2).tolist())
            if "".join(pair) not in tokens:
                pairs.append(pair)
                tokens.append("".join(pair))
        merges = bpe_stream.Merges(pairs)
        merges.window = merges.lookahead + max(map(len, tokens)) + 1
        text = "".join(rng.choice(["a", "b"], 3 * merges.window))
        assert [*merges.tokens(text)] == merges.merge(list(text))


def test_token_segments_round_trip():
    rng = np.random.default_rng(1)
    for ids in ([], [7], [5] * 600, rng.integers(0, 2**32, 700), np.where(rng.random(3000) < 0.02, 2**31, rng.integers(0, 900, 3000))):
        ids = np.array(ids, dtype=np.uint32)
        segment = token_files.encode_ids(ids)
        assert (token_files.decode_ids(segment) == ids).all()
        assert (token_files.decode_ids(segment, 300, 599) == ids[300:599]).all()


def test_token_files_and_packing(spark, docs, nothing, tmp_path):
    tokenizer = subwords.tokenizer_file(spark, "byte_bpe_50k.json")
    library = Tokenizer.from_str(tokenizer.value)
    ids = {3 * i: np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for i, t in enumerate(TEXTS)}
    token_files.write_token_files(docs, str(tmp_path / "ids"), tokenizer, 2)
    start = 0
    for doc_id, r in sorted(by_id(token_files.document_digests(token_files.read_token_files(spark, str(tmp_path / "ids")))).items()):
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids[doc_id]), zlib.crc32(ids[doc_id].tobytes()))
        start += r.n_tokens
    assert start == sum(map(len, ids.values()))
    filled = {}
    for r in packing.pack_documents(docs, tokenizer, 2).collect():
        assert zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in filled.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)])[:-1].tolist() and sum(n for _, n in pieces) <= 1024
    assert len(filled) == -(-start // 1024)
    assert packing.pack_documents(nothing, tokenizer, 2).count() == 0


def test_packing_plan_places_every_piece():
    rng = np.random.default_rng(2)
    counts = Counter(rng.integers(1, 101, 5000).tolist())
    plan = packing.plan_sequences(counts, 100)
    assert sum((Counter({n: c * k for n, k in Counter(lengths).items()}) for c, lengths in plan), Counter()) == counts
    assert all(sum(lengths) <= 100 for _, lengths in plan)
    assert sum(c for c, _ in plan) <= 1.01 * sum(n * c for n, c in counts.items()) / 100 + 1


def test_simhash_groups(docs, nothing):
    prints = {}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[3 * i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    groups = {i: i for i in prints}
    for _ in prints:
        groups = {i: min(groups[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    found = by_id(simhash.near_duplicate_groups(docs))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}
    assert simhash.drop_near_duplicates(docs).count() == len(set(groups.values()))
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_large_shards_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 5)
    rng = np.random.default_rng(3)
    prints = np.unique(rng.integers(0, 2**14, 300))
    links = simhash.near_links(spark.createDataFrame([(int(p), i) for i, p in enumerate(prints)], "fingerprint bigint, node bigint"), 1)
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    label = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 1
    for _ in prints:
        label = np.where(near, label, len(label)).min(axis=1)
    assert [found.get(i, i) for i in range(len(prints))] == label.tolist()


@pytest.mark.parametrize("bucket_bytes", [100, 10**6])
def test_repeated_passages(docs, nothing, monkeypatch, bucket_bytes):
    monkeypatch.setattr(passage_dedup, "BUCKET_BYTES", bucket_bytes)
    seen, found = set(), by_id(passage_dedup.passage_report(docs))
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        windows = [data[p : p + 50] for p in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, dtype=bool)
        for p, w in enumerate(windows):
            if w in seen:
                gone[p : p + 50] = True
        seen.update(windows)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        r = found[3 * i]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), gone.sum(), (np.diff(gone.astype(int)) == -1).sum())
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert passage_dedup.passage_report(nothing).count() == 0


def test_common_passage_is_sent_once(spark):
    rng = np.random.default_rng(6)
    # Made up for the test: one passage in every document, between letters that differ.
    around = ["".join(rng.choice(list("abcdefghij"), 120)) for _ in range(600)]
    rows = [(i, a[:60] + prose(5, 30) + a[60:]) for i, a in enumerate(around)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    marked = spark.sparkContext.broadcast(passage_dedup._repeated_names(docs, 8)[0])
    sizes = passage_dedup._bucket_stretches(docs, marked, 64).groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    # Beside the stretches that reach beyond the passage, each of the three batches sends it once.
    assert sum(r.n for r in sizes) < 4 * 600
    found = by_id(passage_dedup.passage_report(docs))
    assert found[0].n_removed == 0 and all(found[i].n_removed >= len(prose(5, 30)) for i in range(1, 600))


def test_vector_search(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v) for i, v in enumerate(np.round(rng.normal(size=(300, 8)), 1).tolist())]
    odd = [(300, None), (350, [1.0, None]), (400, [float("nan")] * 8), (450, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    vectors = np.floor(256 * np.array([v for _, v in rows], dtype=np.float32).astype(float)).astype(int)
    want = set()
    for q in range(0, 300, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != q][:5]
        want |= {(q, r + 1, i, int(scores[i])) for r, i in enumerate(best)}
    found = exact_search.top_k(exact_search.rounded_vectors(table), F.col("vec_id") % 50 == 0, 5)
    assert {tuple(r) for r in found.collect()} == want


def test_languages(spark, sf_mid):
    found = language_id.document_languages(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/documents.parquet"), "doc_id")
    held_out = found.filter("held_out").toPandas()
    assert (held_out.lang == held_out.lang_pred).mean() > 0.97 and not held_out.rejected.any()
    model = language_id.fit_languages(spark.read.parquet(f"{sf_mid}/documents.parquet"))
    names, scores, rejected = model.predict([None, "", "12 !", "Русский текст не похож на остальные. " * 9])
    assert names[:3] == ["und"] * 3 and (scores[:3] == 0).all() and rejected.all()


@pytest.mark.parametrize("unlearned", ["de", "en", "es", "fr"])
def test_unlearned_languages_are_rejected(spark, sf_mid, unlearned):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    model = language_id.fit_languages(docs.filter(F.col("lang") != unlearned))
    long = docs.filter("length(text) >= 200").toPandas()
    other = long[long.lang == unlearned].text.tolist()
    assert len(other) > 20 and model.predict(other)[2].mean() > 0.95
    # Made up for the test: the same texts in Cyrillic letters.
    cyrillic = ["".join(chr(0x430 + ord(c) * 7 % 32) if c.isalpha() else c for c in t.lower()) for t in long.text]
    assert model.predict(cyrillic)[2].mean() > 0.99


def test_learned_languages_are_kept(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").filter("text rlike '[A-Za-z]'")
    assert language_id.keep_identified(docs).count() == docs.count()


def test_toxicity(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").select("doc_id", "toxic")
    found = toxicity.document_toxicity(spark, sf_mid).join(labels, "doc_id").filter("held_out").toPandas()
    right = ((found.predicted == 1) & (found.toxic == 1)).sum()
    assert right / found.toxic.sum() > 0.5 and right / found.predicted.sum() > 0.8


def test_word_field_marginals_equal_enumeration():
    field = toxicity.WordField(np.array([-1.0, 0.5, 2.0, 0, 0]), np.array([[0.3, -0.4], [0.1, 0.6]]))
    evidence = np.array([0, 1, 0, 0, 2, 0])
    weights, toxic = 0.0, np.zeros(6)
    for n in range(2**7):
        states = [n >> i & 1 for i in range(7)]  # the first stands before the text
        w = np.exp(sum(field.transition[a, b] for a, b in zip(states, states[1:])) + field.emission[evidence] @ states[1:])
        weights, toxic = weights + w, toxic + w * np.array(states[1:])
    places = np.flatnonzero(evidence)
    assert np.allclose(field.marginals(evidence[places], places, 6), (toxic / weights)[places])
