"""Document audits and chat formatting against plain versions, on small rows that hold odd ones."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabulo.llm import chat_format, filter_audit, source_divergence, term_matrix
from tabulo.llm.perfect_hash import PerfectHash

# Made-up rows: null and empty texts, copies, capitals, symbols, many and few different words.
LONG = " ".join(f"word{i}" for i in range(150))
TEXTS = [None, "", " \n", LONG, LONG, LONG, "a b " * 80, "A B " * 80, LONG + " $1", "É $ x", "$", "a\x1cb a b", LONG.upper(), *["SHOUT"] * 4]


@pytest.fixture(scope="module")
def docs(spark):
    ids = [*range(4), None, *range(5, 14), 13, 13, 14]
    rows = [(doc_id, t, (None, "", "en", "de")[i % 4], f"s{i % 3}", i) for i, (doc_id, t) in enumerate(zip(ids, TEXTS, strict=True))]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_words int").repartition(3)


def test_matrix_rows_hold_the_words_of_their_documents(docs, monkeypatch):
    monkeypatch.setattr(term_matrix, "BUCKET_BYTES", 400)
    words, meaning = {}, {}
    for shard in term_matrix.document_term_matrix(docs).collect():
        starts, terms, counts = term_matrix.unpack_rows(shard["matrix"])
        for row, a, b in zip(shard["rows"], starts, starts[1:]):
            want = Counter(re.findall(r"[^\x20\x09-\x0D]+", TEXTS[row["n_words"]] or ""))
            assert sorted(want.values()) == sorted(counts[a:b].tolist())
            words[row["n_words"]], meaning[row["n_words"]] = set(want), set(terms[a:b].tolist())
    assert len(words) == len(TEXTS)
    # Numbers mean the same in every shard: documents share as many as they share words.
    assert all(len(words[i] & words[j]) == len(meaning[i] & meaning[j]) for i in words for j in words)
    assert term_matrix.word_counts(term_matrix.document_term_matrix(docs.limit(0))).count() == 0


def test_filter_audit_equals_applying_the_filters(spark, docs):
    labels = spark.createDataFrame([(3, 1, 0), (5, 1, 1), (7, 0, 1), (13, 1, 1), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    known = {r["doc_id"]: r for r in labels.collect() if r["doc_id"] is not None}
    rows = [(-1 if r["doc_id"] is None else r["doc_id"], r["text"] or "", r["lang"] or "", known.get(r["doc_id"])) for r in docs.collect()]
    want = defaultdict(lambda: [0] * 7)
    failures = []
    for doc_id, text, part, label in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failures.append("".join(letter for letter, fails in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": any(t == text and i < doc_id for i, t, *_ in rows),
        }.items() if fails))
    for order in map("".join, permutations("ABCDE")):
        left = [True] * len(rows)
        for step, letter in enumerate(order, 1):
            for i, (_, _, part, label) in enumerate(rows):
                cell, fails = want[part, order, step], letter in failures[i]
                gone = fails and left[i]
                left[i] = left[i] and not fails
                for k, v in enumerate([left[i], gone, fails and not gone, failures[i] == letter, gone and label and label["quality"], gone and label and label["toxic"]]):
                    cell[k] += bool(v)
    for part, order, step in list(want):
        letter = order[step - 1]
        want[part, order, step][6] = sum(v[1] for (p, o, s), v in want.items() if p == part and o[s - 1] == letter)
    found = filter_audit.all_orders(filter_audit.failed_filters(docs.withColumnRenamed("lang", "part").fillna("", ["part"]), labels))
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r["part"], r["filter_order"], r["step"]): [r[c] for c in columns] for r in found.collect()} == dict(want)


def test_long_texts_reach_python_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(300).selectExpr("id doc_id", "'' part", "repeat('word ', 20000) text").coalesce(1)
    filter_audit.failed_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    sizes = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches), "n long")
    assert max(r["n"] for r in sizes.collect()) < 5_000_000


def test_perfect_hash_numbers_keys_and_nothing_else():
    keys = [f"key{i}".encode() for i in range(5000)]
    hashed = PerfectHash(keys)
    assert sorted(hashed.numbers(keys).tolist()) == list(range(5000))
    assert set(hashed.numbers([b"other%d" % i for i in range(5000)]).tolist()) == {-1}
    assert PerfectHash([]).numbers([b"a"]).tolist() == [-1]


@pytest.mark.parametrize("passes", [1, 3])
def test_source_differences(spark, monkeypatch, passes):
    monkeypatch.setattr(source_divergence, "SHARD_TERMS", 8)
    if passes > 1:
        monkeypatch.setattr(source_divergence, "BROADCAST_BYTES", 1000)
    # Made-up rows: terms that sources use more or less, a rare one, nulls, and a language without terms.
    texts = [(i, " ".join(f"{chr(97 + k)}É_" * (1 + (i * k) % 5) for k in range(20)) + (" rare" if i < 9 else ""), "en", f"s{i % 3}") for i in range(60)]
    texts += [(60, None, "en", None), (61, "x", None, "s0"), (62, "x", None, "s1"), (63, "alone", "de", "s0")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string, source string").repartition(4)
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in texts:
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    want = []
    for (lang, source), own in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= 10]

        def share(*groups):
            held = {t: sum(g[t] for g in groups) for t in kept}
            return {t: 1 + 10**9 * (n + 2) // (sum(held.values()) + 2 * len(kept)) for t, n in held.items()}

        def differ(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = share(own), share(*(c for (la, _), c in counts.items() if la == lang))
        pairs = [(-sum(differ(p[t], share(c)[t]) for t in kept), s) for (la, s), c in counts.items() if la == lang and s != source]
        terms = [(-differ(p[t], q[t]), t) for t in kept if own[t] and p[t] > q[t]]
        want += [(lang, source, "pair", item, -v, i) for i, (v, item) in enumerate(sorted(pairs), 1)]
        want += [(lang, source, "term", item, -v, i) for i, (v, item) in enumerate(sorted(terms, key=lambda x: (x[0], x[1].encode()))[:10], 1)]
    found = source_divergence.source_differences(docs).select("lang", "source", "part", "item", "value", "rank")
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert source_divergence.source_differences(docs.limit(0)).count() == 0


@given(st.text("<|end>turx\\/s[INST]", max_size=40), st.text("<|end>turx\\/s[INST]", max_size=40))
def test_control_strings_in_texts_are_escaped_reversibly(role, text):
    template = chat_format.ChatTemplate()
    rendered, first, last = template.render(role, text)
    assert list(template.parse(rendered * 2)) == [(role, text)] * 2
    assert template.unescape(rendered[first:last]) == text
    assert not any(mark in template.escape(text) for mark in (template.turn, template.text, template.end, *template.reserved))


@pytest.mark.parametrize("part_chars", [10, 10**6])
def test_events_are_folded_and_formatted(spark, monkeypatch, part_chars):
    monkeypatch.setattr(chat_format, "PART_CHARS", part_chars)
    # Made-up chat log, out of order: streaming, an edit, a second attempt, strays and nulls.
    log = [
        (1, 0, "a", 0, "start", "user", None), (1, 0, "a", 1, "delta", None, "Hi"), (1, 0, "a", 2, "delta", None, " all"),
        (1, 1, "a", 0, "start", "assistant", None), (1, 1, "a", 1, "delta", None, "No"), (1, 1, "a", 2, "regenerate", None, "?"),
        (1, 1, "a", 3, "delta", None, "Yes<|end|>"), (1, 1, "a", 4, "edit", None, "Hello</s>"), (1, 1, "a", 5, "delta", None, "!"),
        (1, 1, "b", 0, "start", "assistant", None), (1, 2, "a", 0, "delta", None, "stray"), (2, None, "a", 0, "start", None, "x"),
        (None, 0, "a", 0, "start", "assistant", None), (None, 0, "a", 1, "delta", None, "é"), (1, 1, "b", 1, "unknown", None, "x"),
    ]
    events = spark.createDataFrame(log[::-1], "conv_id long, turn int, message string, seq int, kind string, role string, text string")

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    found = {r["conv_id"]: tuple(r)[1:5] for r in chat_format.conversation_digests(chat_format.format_conversations(events)).collect()}
    assert found == {
        1: (3, sha("user\nHi all\nassistant\nHello</s>!\nassistant\n\n"), 10, sha("Hello</s>!")),
        2: (1, sha("\n\n"), 0, sha("")),
        None: (1, sha("assistant\né\n"), 1, sha("é")),
    }
    assert chat_format.conversation_digests(chat_format.format_conversations(events.limit(0))).count() == 0
