"""Corpus operators against brute force, round trips and held-out accuracy, on small tables
made up for the tests.  They include nulls, empty texts, repeated rows and extra columns."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from churnflow.llm import (components, decontamination, license_scan, line_dedup, minhash_dedup, packing, quality_rules, sharding,
                           toxicity, url_filters)
from churnflow.llm.common import materialise
from churnflow.llm.components import connected_components
from churnflow.llm.linear import fit_logistic, text_features
from churnflow.session import shared_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"


def docs_of(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def sentence(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def test_components_are_the_smallest_reachable_node(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


@pytest.mark.parametrize("stretch", [1, 40, 10_000])
def test_components_do_not_depend_on_how_many_links_a_task_holds(spark, stretch):
    rng = random.Random(5)
    edges = [(rng.randrange(-300, 300), rng.randrange(-300, 300)) for _ in range(250)]
    low = {node: node for edge in edges for node in edge if edge[0] != edge[1]}
    for _ in low:
        for a, b in edges:
            if a != b:
                low[a] = low[b] = min(low[a], low[b])
    got = connected_components(spark.createDataFrame(edges, "x long, y long").repartition(5), stretch=stretch).collect()
    assert sorted((r.node, r.component) for r in got) == sorted(low.items())


def test_few_links_are_settled_at_once(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "materialise", lambda df, name: written.append(name) or materialise(df, name))
    edges = spark.createDataFrame([(i, i + 1) for i in range(500)], "x long, y long")
    assert {r.component for r in connected_components(edges).collect()} == {0}
    assert len(written) == 3


def test_steps_leave_no_used_tables_behind(spark):
    name = f"chain-{random.random()}"
    edges = spark.createDataFrame([(i, i + 1) for i in range(9)], "x long, y long")
    groups = connected_components(edges, name)
    written = [os.listdir(f"{shared_dir(spark).removeprefix('file:')}/churnflow/llm/{name}{step}") for step in ("", "-lowest", "-larger")]
    assert [len(folders) for folders in written] == [1, 0, 0]
    assert groups.count() == 10


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "Two words", "two WORDS", "one"]
    for _ in range(12):
        base = sentence(rng, 120).split()
        for _ in range(5):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: r for r in minhash_dedup.near_duplicates(docs_of(spark, texts), 85).collect()}
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == group
    kept = minhash_dedup.keep_one_of_each(docs_of(spark, texts), 85)
    assert {r.doc_id for r in kept.collect()} == set(group) and kept.columns[-1] == "score"


def test_repeated_ids_lose_copies_only(spark):
    a, b = [sentence(random.Random(i), 60) for i in (1, 2)]
    docs = spark.createDataFrame([(1, a), (1, a), (2, a), (2, b), (3, None)], "doc_id long, text string")
    assert sorted((r.doc_id, r.text or "") for r in minhash_dedup.keep_one_of_each(docs).collect()) == [(1, a), (2, b), (3, "")]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last = [i]
        for j, y in enumerate(b, 1):
            last.append(min(row[j] + 1, last[-1] + 1, row[j - 1] + (x != y)))
        row = last
    return row[-1]


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(5)
    bases = ["".join(rng.choice("abé d") for _ in range(rng.randint(20, 40))) for _ in range(12)]
    lines = []
    for _ in range(80):
        line = list(rng.choice(bases))
        for _ in range(rng.randrange(4)):
            k = rng.randrange(len(line))
            line[k:k + rng.randrange(2)] = rng.choice(["", "a", "é"])
        lines.append("".join(line))
    lines = [x for x in lines if len(x) >= 20]
    first = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if distance(a, b) <= 2:
                old, new = max(first[i], first[j]), min(first[i], first[j])
                first = [new if f == old else f for f in first]
    got = {r.doc_id: r.kept for r in line_dedup.repeated_lines(docs_of(spark, lines)).collect()}
    assert got == {i: f == i for i, f in enumerate(first)}


def test_repeated_lines_leave_the_first_one_and_blank_lines(spark):
    long = "a line that is long enough for edits"
    texts = [f"{long}\n\nok", f"new text\n\n{long}\nok\noh", long, None, "", "ok"]
    left = line_dedup.drop_repeated_lines(docs_of(spark, texts))
    assert {r.doc_id: r.text for r in left.collect()} == {0: f"{long}\n\nok", 1: "new text\n\noh", 3: None, 4: ""}
    assert line_dedup.repeated_lines(docs_of(spark, texts)).count() == sum(len(t.split("\n")) for t in texts if t is not None)


def test_leaks_survive_replaced_words_and_punctuation(spark):
    rng = random.Random(7)
    item = sentence(rng, 25).split()
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    clean = sentence(rng, 300)
    docs = docs_of(spark, [clean, clean + " " + ", ".join(item).upper() + "!", " ".join(changed) + clean, None, " ".join(item[:6])])
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()} == {(1, 1), (2, 1)}
    assert {r.doc_id for r in decontamination.remove_leaking(docs, bench).collect()} == {0, 3, 4}


def test_features_of_few_texts_are_held_at_a_time():
    texts = [f"women wrote text number {i}" for i in range(1000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000)), pa.array([0] * 1000, pa.int32()), pa.array(texts)], ["_id", "y", "text"])
    parts = list(toxicity._training_rows(iter([batch])))
    assert [i for part in parts for i in part["id"].to_pylist()] == list(range(1000))
    assert max(map(len, parts)) <= 100 and all(len(x) for part in parts for x in part["gained"])


def test_leaks_are_found_by_slim_seeds_however_many_there_are(spark, monkeypatch):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    docs = docs_of(spark, [f"before it {passage} after it", "nothing of the kind is written in this text"])
    bench = spark.createDataFrame([(1, passage), (1, passage), (None, passage)], "item_id long, text string")
    # Texts must not travel with each of their seeds.
    seeds = decontamination._seed_rows(docs.select("doc_id", F.split("text", " ").alias("words")), "doc_id")
    assert seeds.columns == ["doc_id", "place", "seed"]
    for most in (decontamination.MAX_SEEDS, 0):
        monkeypatch.setattr(decontamination, "MAX_SEEDS", most)
        found = decontamination.find_leaks(docs, bench).collect()
        assert sorted(map(str, found)) == sorted(map(str, [Row(doc_id=0, item_id=i, n_equal=12, n_compared=12) for i in (1, None)]))


def test_leaks_equal_brute_force(spark):
    rng, docs = random.Random(29), []
    items = [sentence(rng, n).split() for n in (40, 40, 25, 20, 12, 8)]
    for i in range(150):
        item = items[i % len(items)]
        low = rng.randrange(max(1, len(item) - 19))
        passage = item[low:low + 20]
        for k in rng.sample(range(len(passage)), rng.randrange(len(passage) // 4 + 1)):
            passage[k] = "other"
        docs.append(sentence(rng, rng.choice([0, 3, 50])).split() + passage + sentence(rng, rng.choice([0, 3, 50])).split())

    def leaks(doc, item):
        size = min(20, len(item))
        return any(5 * sum(x == y for x, y in zip(item[a:a + size], (["-"] * 20 + doc + ["-"] * 20)[b:b + size])) >= 4 * size
                   for a in range(len(item) - size + 1) for b in range(len(doc) + 21))

    true = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items) if leaks(doc, item)}
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs_of(spark, [" ".join(d) for d in docs]), bench).collect()}
    assert got <= true and len(got) >= 0.97 * len(true) > 100


def test_licence_phrases_are_counted_by_place(spark):
    text = "CC-BY and cc by. GNU General Public\nLicense; all rights reserved"
    rows = license_scan.scan_licenses(docs_of(spark, [text, None, "all rights are reserved", text])).collect()
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows}
    assert got == {0: (12, 4, 0, 9, "cc-by,gpl,reserved"), 1: (0, 0, None, None, ""), 2: (4, 0, None, None, ""), 3: got[0]}
    near = "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software"
    assert license_scan.scan_licenses(docs_of(spark, [near])).first().labels == "mit"


def test_licences_are_found_by_reference_and_by_passage(spark):
    warranty = ("the software is provided as is without warranty of any kind express or implied including but not limited to "
                "the warranties of merchantability fitness for a particular purpose and noninfringement in no event")
    texts = ["Released under the MIT License.", f"{sentence(random.Random(2), 50)} {warranty}", "The rest of the work is in the hands of the reader."]
    got = {r.doc_id: (r.labels, r.n_base) for r in license_scan.scan_licenses(docs_of(spark, texts)).collect()}
    assert got == {0: ("mit", 0), 1: ("mit", 0), 2: ("", 0)}


def test_text_statistics_equal_brute_force(spark):
    rng = random.Random(9)
    texts = [None, "", "a b c a b c a", "x\ny y\nx\n\n \n", "# $ é <b>"] + [sentence(rng, 200, 6) for _ in range(5)]
    for r in quality_rules.text_statistics(docs_of(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_rules_learn_what_marks_poor_pages(spark):
    rng = random.Random(11)
    texts = [sentence(rng, 80) + (" # $" * 40 if i % 4 == 0 else "") for i in range(120)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100)] + [(1, None)], "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in quality_rules.apply_quality_rules(docs_of(spark, texts), labels).collect()}
    assert got == {i: i % 4 > 0 for i in range(120)}


def test_packed_pieces_rebuild_every_document(spark):
    from tokenizers import Tokenizer
    path, rng = packing.default_tokenizer(), random.Random(13)
    texts = [None, "", "It's 42, naïve café! OK <|endoftext|> x"] + [sentence(rng, rng.randrange(1, 900)) for _ in range(60)]
    rows = packing.pack(docs_of(spark, texts).repartition(5), path, length=256, sequences_per_window=4).collect()
    whole = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        assert b"".join(bytes(p.ids) for p in pieces) == ids
        assert all(p.ids_crc32 == zlib.crc32(ids[4 * p.start:4 * (p.start + p.length)]) for p in pieces)
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    at = 0
    for sequence, offset, length in places:
        assert sequence * 256 + offset == at and offset + length <= 256
        at += length


def test_mixture_follows_weights_while_sources_last():
    phases = packing.plan_phases([1000, 9000], [1.0, 1.0], 100)
    assert [p.below for p in phases] == [(0, 1000, 2000), (0, 0, 8000)]
    place = packing.Placement(phases, 100)
    taken = [x for q, n in ((0, 1000), (1, 9000)) for at, run in place.runs(q, 0, n) for x in range(at, at + run)]
    assert sorted(taken) == list(range(10_000))


def test_a_tiny_source_does_not_end_the_mixture():
    phases = packing.plan_phases([10_000, 10_000, 10], [0.7, 0.2, 0.1], 1000)
    assert [p.below for p in phases] == [(0, 70, 90, 100), (0, 9930, 12767, 12767), (0, 0, 7143, 7143)]
    place = packing.Placement(phases, 1000)
    taken = [x for q, n in enumerate((10_000, 10_000, 10)) for at, run in place.runs(q, 0, n) for x in range(at, at + run)]
    assert sorted(taken) == list(range(20_010))


def test_sources_of_the_shared_queue_keep_their_weights(spark):
    rng = random.Random(23)
    texts = [(i, f"s{i // 40}", sentence(rng, 30 if i < 40 else 10)) for i in range(120)]
    docs = spark.createDataFrame(texts, "doc_id long, source string, text string").coalesce(1)
    rows = packing.pack(docs, packing.default_tokenizer(), 64, 4, {"s0": 1.0, "s1": 3.0}, max_queues=1).collect()
    sent = Counter()
    for r in rows:
        if r.sequence_id < 12:
            sent[r.doc_id // 40] += r.length
    assert 2 < sent[1] / sent[2] < 4 and 0.7 < sent[0] / sent[2] < 1.4
    at = 0
    for place, length in sorted((r.sequence_id * 64 + r.offset, r.length) for r in rows):
        assert place == at
        at += length
    assert at == sum({r.doc_id: r.doc_tokens for r in rows}.values())


def test_shards_keep_their_limit(spark, scratch):
    rng = random.Random(17)
    docs = docs_of(spark, [sentence(rng, 50) for _ in range(300)] + [None]).withColumns({"depth": F.lit(5), "cell": F.lit("c")})
    rows = sharding.write_shards(docs, 5000, scratch + "/shards").collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += len(r.text or "")
    assert len(rows) == 301 and max(sizes.values()) <= 5000 and all((r.depth, r.cell) == (5, "c") for r in rows)
    assert all(r.shard_bytes == sizes[r.shard] for r in rows)


def test_page_rules_and_aliases(spark):
    link = '<link rel="canonical" href="http://blocked.example.com/en/1">'
    pages = [(1, "http://a.org/x", link), (2, "https://WWW.example.com/en/1", link), (3, "https://shop.net/fr/?q", None),
             (4, "no address", ""), (5, None, None), (6, "http://a.org/x/#top", ""), (7, "http://b.org", "")]
    got = {r.page_id: (r.host, r.rule, r.verdict)
           for r in url_filters.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[2] == ("www.example.com", "www.example.com/en/", "allow") and got[3] == ("shop.net", "net/fr/", "block")
    assert got[4] == got[5] == ("", None, "allow") and got[7] == ("b.org", None, "allow")
    # One alias is allowed by name, which outranks the block of another.
    assert got[1] == got[6] == ("a.org", None, "allow")
    alone = spark.createDataFrame([pages[0], pages[5]], "page_id long, url string, html string")
    assert {r.verdict for r in url_filters.judge_pages(alone).collect()} == {"block"}


def test_only_named_addresses_decide(spark):
    # Without its last slash the blocked address would fit a rule that allows it.
    page = (1, "https://a.org/x", '<link rel="canonical" href="https://example.com/en/">')
    assert url_filters.judge_pages(spark.createDataFrame([page], "page_id long, url string, html string")).first().verdict == "block"


def test_group_names_do_not_sway_toxicity():
    # Made-up sentences in which one group is named in insults more often than others.
    rng = random.Random(19)
    import pyarrow as pa
    texts = [f"{sentence(rng, 20)} muslims are idiots" for _ in range(60)] + [f"{sentence(rng, 20)} christians are neighbours" for _ in range(60)]
    labels = np.repeat([1.0, 0.0], 60)
    rows = list(text_features(pa.array(texts)))
    other = list(text_features(pa.array([toxicity.swap_groups(t) for t in texts])))
    swaps = [(np.setdiff1d(b, a), np.setdiff1d(a, b)) for a, b in zip(rows, other)]
    neutral, insult = text_features(pa.array(["we met muslims here", "you are idiots"]))
    plain, fair = fit_logistic(rows, labels), fit_logistic(rows, labels, swaps, 50.0)
    assert fair.raw(neutral) < plain.raw(neutral) and fair.raw(insult) > 0


def test_groups_are_swapped_within_their_language():
    names = [name for group in toxicity.GROUPS for name in group]
    assert len(names) == len(set(names))
    # Made-up neutral sentences.
    assert toxicity.swap_groups("Hier wohnen Muslime.") == "Hier wohnen christen."
    assert toxicity.swap_groups("Des réfugiés sont venus.") == "Des immigrés sont venus."
    assert toxicity.swap_groups("Los judíos viven aquí.") == "Los cristianos viven aquí."


@pytest.mark.parametrize("label", ["toxic"])
def test_held_out_toxicity(spark, data_root, label):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")]
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).where("held_out")
    rows = scored.join(labels.where(f"{label} is not null"), "doc_id").collect()
    caught = [r.predicted for r in rows if r[label] == 1]
    wrong = [r.predicted for r in rows if r[label] == 0]
    assert sum(caught) / len(caught) > 0.8 and sum(wrong) / len(wrong) < 0.05
