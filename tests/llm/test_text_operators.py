"""Each operator on a table of odd rows, against a brute-force version; and on no rows."""

from __future__ import annotations

import collections
import json
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_one_of_each_group
from gradewise.llm import tool_calls
from gradewise.operators.components import connected_components
from gradewise.llm.license_scan import NOTICES, align, find_notices
from gradewise.llm.mixing import mix_documents, mixed_sizes
from gradewise.llm.near_duplicates import drop_near_duplicates, near_duplicates
from gradewise.llm.packing import pack_documents, plan_sequences
from gradewise.llm.quality_rules import QualityModel, fit_quality_model, judge_quality, keep_good, train_quality_model
from gradewise.llm.repeated_passages import remove_repeated_passages
from gradewise.llm.simhash import count_near, fingerprints, within_radius
from gradewise.llm.token_counts import count_tokens
from gradewise.llm.tool_calls import link_tool_calls
from gradewise.llm.url_filter import canonical_url, judge_urls
from texts import edited, frame, odd_documents, prose, words

TEXTS = {d[0]: d[1] for d in odd_documents()}
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def by_id(df) -> dict:
    rows = df.collect()
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: r for r in rows}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates(spark, percent):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, t in TEXTS.items():
        w = words((t or "").translate(lower))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(near_duplicates(frame(spark), percent))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_texts_exactly_at_the_threshold_are_grouped(spark):
    rows = []
    for pair in range(400):  # 4 n shingles, and n more in the longer text
        n = 18 + pair % 12
        longer = [f"w{pair}x{k}" for k in range(5 * n + 4)]
        rows += [(2 * pair, " ".join(longer), None, "", "", 0), (2 * pair + 1, " ".join(longer[:4 * n + 4]), None, "", "", 0)]
    got = by_id(near_duplicates(frame(spark, rows), 80))
    assert [i for i, r in got.items() if r.component_id != i // 2 * 2] == []


def test_documents_without_an_id_are_grouped_and_kept(spark):
    base, other = prose(150, 1), prose(150, 5)
    texts = [(7, base), (None, edited(base, 40)), (None, other), (None, edited(other, 40)), (None, prose(150, 8)), (None, None), (8, "")]
    rows = [(i, t, None, "", "", n) for n, (i, t) in enumerate(texts)]
    kept = {r.n for r in keep_one_of_each_group(spark, frame(spark, rows), "").collect()}
    assert kept - {2, 3} == {0, 4, 5, 6} and len(kept & {2, 3}) == 1


def test_one_of_equal_texts_without_an_id_is_kept(spark):
    texts = [(None, prose(150, 1))] * 3 + [(None, None)] * 2 + [(None, " ")] * 2 + [(3, prose(150, 2)), (None, prose(150, 2))]
    kept = drop_near_duplicates(frame(spark, [(i, t, None, "", "", n) for n, (i, t) in enumerate(texts)])).collect()
    assert len(kept) == 6 and sorted(r.n for r in kept)[-5:] == [3, 4, 5, 6, 7]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}}


@pytest.mark.parametrize("window", [13, 50])
def test_repeated_passages(spark, window):
    first = {}
    for i in sorted(TEXTS):
        w = words(TEXTS[i])
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k:k + window]), i)
    got = by_id(remove_repeated_passages(frame(spark), window))
    for i, t in TEXTS.items():
        w = words(t)
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < i for j in range(window)}
        kept = [x for k, x in enumerate(w) if k not in gone]
        assert (got[i].n_words, got[i].n_removed, words(got[i].text)) == (len(w), len(gone), kept), i
    assert got[10].text == TEXTS[10] and got[10]["_text"] == "other"


def test_columns_with_clashing_names_come_through(spark):
    given = frame(spark).selectExpr("n AS n_removed", "text", "_chunk", "doc_id", "'x' AS _row", "n AS _id", "-1 AS n_words")
    got = remove_repeated_passages(given, 13)
    assert got.columns == ["text", "_chunk", "doc_id", "_row", "_id", "n_words", "n_removed"]
    plain = by_id(remove_repeated_passages(frame(spark), 13))
    for i, r in by_id(got.select("doc_id", *[c for c in got.columns if c != "doc_id"])).items():
        assert (r.text, r.n_words, r.n_removed) == (plain[i].text, plain[i].n_words, plain[i].n_removed)
        assert (r["_chunk"], r["_row"], r["_id"]) == ("other", "x", i - 10)


def test_quality_counts_and_verdict(spark):
    # Invented examples of good texts, and of bad ones full of symbols.
    good = [(i, prose(200, i), None, "", "", 1) for i in range(100, 160)]
    bad = [(i, prose(200, i).replace(" ", "$$ "), None, "", "", 0) for i in range(160, 200)]
    labelled = frame(spark, good + bad)
    model = train_quality_model(labelled, labelled.select("doc_id", F.col("n").alias("quality")))
    verdicts = by_id(judge_quality(labelled, model))
    assert np.mean([verdicts[i].kept == (i < 160) for i in verdicts]) >= 0.95
    for i, r in by_id(judge_quality(frame(spark), model)).items():
        t, w = TEXTS[i] or "", words(TEXTS[i])
        seen = collections.Counter(zip(w, w[1:], w[2:]))
        repeats = {k + j for k in range(len(w) - 2) if seen[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in t.split("\n") if words(x)]
        want = (len(w), sum(map(len, w)), sum(t.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeats))
        assert tuple(r)[1:6] == want, i
        assert r.base_failed == (len(w) < 50 or 2 * len(repeats) > len(w)) and not (r.base_failed and r.kept)
    assert fit_quality_model({c: np.zeros(0) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "capitals", "letters", "marks", "n_lines")},
        np.zeros(0)).forest is None


def test_fingerprints_and_search(spark):
    got = {i: r.fingerprint for i, r in by_id(fingerprints(frame(spark), ["doc_id"])).items()}
    assert set(got) == set(TEXTS) and got[10] == got[14] and got[15] == got[16] == 0
    apart = lambda a, b: bin((a ^ b) & (1 << 64) - 1).count("1")
    assert apart(got[10], got[11]) < 12 < apart(got[10], got[22])
    r = np.random.default_rng(1)
    some = [int(x) for x in r.integers(-2**63, 2**63, 60)]
    near = [x ^ (1 << int(r.integers(63))) ^ (1 << int(r.integers(63))) for x in some]
    table = lambda v: spark.createDataFrame([(x,) for x in v], "fingerprint long")
    found = {(q, f, d) for q, f, d in within_radius(table(some[:20]), table(some + near), 3).collect()}
    assert found == {(q, f, apart(q, f)) for q in some[:20] for f in some + near if apart(q, f) <= 3}


def test_token_counts_equal_the_library(spark):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for i, r in by_id(count_tokens(frame(spark), path, limit=100)).items():
        n = len(library.encode(TEXTS[i] or "", add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((TEXTS[i] or "").encode()), n, n > 100), i


def test_packing_holds_every_token_once(spark):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = pack_documents(frame(spark), path, capacity=256, keep_ids=True).collect()
    ids = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        ids[r.doc_id] += r.ids
    assert ids == {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in TEXTS.items()}
    filled = collections.defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 256 and len(filled) <= -(-sum(filled.values()) // 256) + 1


def test_packing_plan_places_each_length_once():
    counts = {100: 1, 60: 7, 50: 3, 41: 5, 10: 20, 1: 3}
    plan = plan_sequences(counts, 100)
    assert plan.groupby("length")["n"].sum().to_dict() == counts


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), [None, "a", "b"][min(i % 4, 2)], "", "", 0) for i in range(3000)]
    got = mixed_sizes(frame(spark, rows)).toPandas()
    assert (got["taken"] <= 2 * got["size"]).all() and len(got) == 3000
    for (source_size, target), own in got.groupby(["source_size", "target"]):
        assert own["size"].sum() == source_size and abs(own["taken"].sum() - target) <= 7
    assert abs(got.drop_duplicates("source_size")["target"].sum() - 1.5 * got["size"].sum()) < 1
    mixed = mix_documents(frame(spark, rows)).groupBy("doc_id").count().collect()
    taken = {r["doc_id"]: r["taken"] // r["size"] for r in got.to_dict("records") if r["taken"]}
    assert {r["doc_id"]: r["count"] for r in mixed} == taken


def test_notices_survive_small_edits(spark):
    text = prose(60, 9) + "This program is free software: you may redistribute it and/or modify it under the terms of the " \
        "GNU General Public License as published by the Free Software Foundation, version 3 of the License, or " \
        "(at your option) any later version. " + prose(20, 8) + "\nReleased under the MIT License.\nReleased under the MIT License."
    got = find_notices(frame(spark, [(1, text, None, "", "", 0), (2, None, None, "", "", 0), (3, prose(99, 1), None, "", "", 0)])).collect()
    assert [(r.doc_id, r.notice) for r in sorted(got, key=lambda r: r.first_word)] == [
        (1, "GPL-3.0"), (1, "MIT statement"), (1, "MIT statement")]
    last = max(got, key=lambda r: r.first_word)
    assert words(text)[last.first_word:last.last_word + 1] == "Released under the MIT License.".split()
    assert align([1, 2, 9, 3, 4, 5], [2, 3, 8, 4, 5]) == [(1, 0), (3, 1), (4, 3), (5, 4)]


def test_every_copy_of_a_notice_is_found(spark):
    common = "the file is of use to any and all in it or for you and may be used as is " * 4
    names = ["MIT", "Apache-2.0", "GPL-3.0"]
    rows = [(2 * k + apart, (common * apart + NOTICES[n] + " ") * 3 + common, None, "", "", 0)
            for k, n in enumerate(names) for apart in (0, 1)]
    got = find_notices(frame(spark, rows)).collect()
    for i, text, *_ in rows:
        notice = words(NOTICES[names[i // 2]])
        own = sorted((r for r in got if r.doc_id == i), key=lambda r: r.first_word)
        assert [(r.notice, r.coverage) for r in own] == [(names[i // 2], 1.0)] * 3
        assert all(words(text)[r.first_word:r.last_word + 1] == notice for r in own)


def test_urls_follow_rules_then_the_list(spark):
    urls = [  # addresses made up for the test
        "http://www.Example.org/es/1", "https://example.org", "http://a.com/x/?utm_source=f&b=1#t", "http://www.a.com/x?b=1",
        "http://a.com/y", None, "no address", "http://x.org/a", "http://myorg/a", "http://b.com/fr/2"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    blocked = spark.createDataFrame([("https://a.com/x?b=1",), (None,)], "url string")
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("allow", "com/fr/")]
    got = by_id(judge_urls(pages, rules, blocked))
    assert [(got[i].rule, got[i].verdict) for i in range(10)] == [
        ("example.org/es/", "block"), (None, "allow"), (None, "block"), (None, "block"), (None, "allow"),
        (None, "allow"), (None, "allow"), ("org/", "allow"), (None, "allow"), ("com/fr/", "allow")]
    assert (got[0].host, got[0].path, got[6].host, got[1].path) == ("www.example.org", "/es/1", "", "")
    assert pages.select(canonical_url(F.col("url"))).first()[0] == "example.org/es/1"


def test_tool_calls_follow_what_they_need(spark):
    # Tools and calls made up for the test.
    schemas = {"add": {"properties": {"a": {"type": "number"}, "b": {"type": "number"}}, "required": ["a"]}}
    calls = spark.createDataFrame([
        (1, 0, "x", "add", '{"b": "$y", "a": 1}'), (1, 1, "y", "add", '{"a": 2}'), (1, 2, "z", "add", '{"a": "$x"}'),
        (1, 3, "p", "add", '{"a": "$q"}'), (1, 4, "q", "add", '{"a": "$p"}'), (1, 5, "y", "add", '{"a": 9}'),
        (2, 0, "x", "add", '{"b": true}'), (2, 1, "t", "none", "{}"), (2, 2, "j", "add", "{"), (2, 3, None, "add", "{}")],
        "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, c, "é") for c in "xyzpq"] + [(2, "w", "lost")], "conv_id long, call_id string, content string")
    got = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, results, schemas).collect()}
    assert {k: (r.level, r.error) for k, r in got.items()} == {
        (1, "x"): (1, None), (1, "y"): (0, None), (1, "z"): (2, None), (1, "p"): (None, None), (1, "q"): (None, None),
        (2, "x"): (0, "missing a"), (2, "t"): (0, "unknown tool"), (2, "j"): (0, "arguments are not JSON")}
    assert got[1, "y"].message == '{"arguments":{"a":2},"id":"y","name":"add","result":"é"}'
    assert json.loads(got[1, "x"].message)["arguments"] == {"a": 1, "b": "$y"}


def test_long_chains_and_long_conversations_are_put_in_order(spark, monkeypatch):
    # Calls made up for the test: a chain of 1,000, the same again, and a few in a circle.
    schemas = {"next": {"properties": {"a": {"type": "string"}}}}
    chain = [(c, i, f"k{i}", "next", json.dumps({"a": f"$k{i - 1}"} if i else {})) for c in ("u", "v") for i in range(1000)]
    circle = [("w", i, f"k{i}", "next", json.dumps({"a": f"$k{(i + 1) % 3}"})) for i in range(3)]
    columns = "conv_id string, turn int, call_id string, name string, arguments string"

    def levels(rows):
        calls = spark.createDataFrame(rows, columns)
        linked = link_tool_calls(calls, calls.selectExpr("conv_id", "call_id", "'r' AS content"), schemas)
        return {(r.conv_id, r.turn): r.level for r in linked.collect()}

    assert levels(chain + circle) == {(c, i): i for c in ("u", "v") for i in range(1000)} | {("w", i): None for i in range(3)}
    monkeypatch.setattr(tool_calls, "IN_ONE_TASK", 8)
    some = chain[:7] + chain[1000:1003] + circle
    assert levels(some) == {(c, i): i if c != "w" else None for c, i, *_ in some}


def test_levels_of_random_calls():
    draw = random.Random(2)
    for _ in range(300):
        n = draw.randrange(1, 9)
        refers = {str(i): [str(draw.randrange(n + 1)) for _ in range(draw.randrange(3))] for i in range(n)}

        def level(call, above=()):
            if call in above:
                return None
            own = [level(r, (*above, call)) for r in refers[call] if r in refers]
            return None if None in own else 1 + max(own, default=-1)

        assert tool_calls.call_levels(refers) == {c: x for c in refers if (x := level(c)) is not None}


def test_near_fingerprints_are_counted_by_row(spark):
    own = spark.createDataFrame([(0, 5), (1, 5), (2, 5), (3, 4), (4, 4), (20, -1), (21, 0xFF)], "doc_id long, fingerprint long")
    assert {r.doc_id: r.n_near for r in count_near(own.filter("doc_id % 20 = 0"), own).collect()} == {0: 4, 20: 0}


def test_edited_copies_of_all_notices_are_found(spark):
    names = list(NOTICES)
    edited = []
    for i, name in enumerate(names):
        own = NOTICES[name].split()
        edited.append([w.upper() for k, w in enumerate(own) if len(own) < 20 or k % 15 != 7])
    rows = [(i, prose(40, i) + " " + " ".join(own) + "; " + prose(30, i + 50), None, "", "", 0) for i, own in enumerate(edited)]
    got = {}
    for r in find_notices(frame(spark, rows)).collect():
        got.setdefault(r.doc_id, []).append(r.notice)
    assert got == {i: [name] for i, name in enumerate(names)}


def test_odd_arguments_are_faults_and_stop_nothing(spark):
    # Arguments made up for the test: half a character, numbers that JSON lacks, deep nesting, an odd schema.
    schemas = {"add": {"properties": {"a": {"type": "number"}, "c": {"type": "colour"}}}, "bare": {}}
    given = [("add", '{"a": "\\ud800"}'), ("add", '{"a": NaN}'), ("add", '{"a": 1e999}'), ("add", '{"a": ' + "[" * 1500 + "]" * 1500 + "}"),
             ("add", '{"a": ' + "[" * 200_000 + "}"), ("add", '{"c": 1}'), ("bare", '{"x": 1}'), ("bare", "{}"), ("add", None), (None, "{}")]
    calls = spark.createDataFrame([(1, i, f"c{i}", n, a) for i, (n, a) in enumerate(given)],
                                  "conv_id long, turn long, call_id string, name string, arguments string")
    got = {r.turn: r for r in link_tool_calls(calls, calls.select("conv_id", "call_id", F.lit("r").alias("content")), schemas).collect()}
    no_json, deep = "arguments are not JSON", "arguments are nested too deeply"
    assert [got[i].error for i in range(len(given))] == [
        no_json, no_json, no_json, deep, deep, "the schema gives c no known type", "unexpected x", None, no_json, "unknown tool"]
    assert all(json.loads(r.message)["id"] == r.call_id for r in got.values())


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, [])
    for result in (
        near_duplicates(none), remove_repeated_passages(none), judge_quality(none, QualityModel()),
        keep_good(none, QualityModel()), fingerprints(none, ["doc_id"]), mixed_sizes(none), mix_documents(none),
        find_notices(none), count_tokens(none, os.path.join(TOKENIZERS, "byte_bpe_50k.json")),
        pack_documents(none, os.path.join(TOKENIZERS, "word_bpe_49k.json"))):
        assert result.count() == 0
