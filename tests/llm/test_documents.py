"""Document operators against brute force, round trips and hand-written results, on small rows made up here."""

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest

from planflow.llm.archive_fixity import archive_records, audit_replicas
from planflow.llm.exact_duplicates import ROUNDS, exact_duplicates, merge_runs
from planflow.llm.mixing import Mix, mix_sources
from planflow.llm.packing import default_ranks_file, pack_documents, place
from planflow.llm.quality import score_quality, train_quality
from planflow.llm.repeated_lines import remove_repeated_lines
from planflow.llm.sketches import edited_fingerprints, with_sketch
from planflow.llm.toxicity import BUCKETS, WordOdds, score_toxicity, subwords, train_toxicity, worst_window
from planflow.llm.web_text import extract_text, main_text

#: Columns that clash with names the operators use themselves.
DOCS = "doc_id long, text string, source string, id string, fp string, label string, tokens string"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    base = [words(rng, rng.choice([3, 30, 120])) for _ in range(40)]
    long = words(rng, 6000)
    edited = [re.sub(r"^\S+", "changed", base[i]) for i in range(12)]
    upper = [base[3].upper(), base[3] + " "]
    return [None, "", "  \n", "", "a", *base, *base[:6], *edited, *upper, long, long, "word  two  spaces\n\nend É é"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(3 * i + 1, t, None if i % 11 == 0 else f"s{min(i % 7, 2)}", "x", None, "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(nodes, 2):
            if root[a] != root[b] and linked(a, b):
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_exact_duplicates_equal_brute_force(docs, texts, keep, best):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    plain = {3 * i + 1: (t or "").translate(lower) for i, t in enumerate(texts)}
    groups = {}
    for i, t in plain.items():
        groups.setdefault(t, []).append(i)
    expected = {
        (i, best(groups[t]), len(groups[t]), i == best(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        for i, t in plain.items()
    }
    assert {tuple(r) for r in exact_duplicates(docs, keep).collect()} == expected


def test_digest_runs_are_merged_by_sorting_in_every_round(spark):
    ids = [5, None, 3, None, None, 9]
    rows = [(i, b"same" if n < 4 else b"%d" % n, 4) for n, i in enumerate(ids)]
    digests = spark.createDataFrame(rows, "id long, digest binary, n_bytes int").repartition(4)
    merged = merge_runs(digests, "smallest")
    assert {(bytes(r.digest), r.keep_id, r.group_size) for r in merged.collect()} == {
        (b"same", 3, 4), (b"4", None, 1), (b"5", 9, 1)}
    plan = merged._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortAggregate") == 2 * ROUNDS and "HashAggregate" not in plan  # within a run, then between runs


def test_packing_keeps_every_token_once(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_documents(docs, default_ranks_file(), window=256).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        assert p.length * 4 == len(p.ids) and 0 < p.length <= 256
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for i, text in enumerate(texts):
        own = sorted(by_doc[3 * i + 1], key=lambda p: p.start)
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert b"".join(p.ids for p in own) == b"".join(t.to_bytes(4, "little") for t in expected)
        assert [p.start for p in own] == [sum(q.length for q in own[:n]) for n in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(expected)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:n]) for n in range(len(own))]
        assert sum(p.length for p in own) <= 256


def test_placing_equals_scanning_all_windows_for_the_tightest():
    rng = random.Random(1)
    lengths = [rng.randint(1, 64) for _ in range(500)]
    room = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, r in enumerate(room) if r >= length]
        if fitting:
            room[min(fitting, key=lambda i: room[i])] -= length
        else:
            room.append(64 - length)
    placed = place(lengths, 64)
    used = {}
    for (window, _), length in zip(placed, lengths):
        used[window] = used.get(window, 0) + length
    assert sorted(64 - u for u in used.values()) == sorted(room)


def test_mixing_uses_every_document_and_repeats_none_too_often(spark):
    rows = [(i, "word " * (20 + i % 9), "big" if i % 10 else ("small" if i % 20 else None)) for i in range(2000)]
    uses = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), Mix(repetition=3.0),
                       block_tokens=10_000).collect()
    count, tokens = {}, {}
    for u in uses:
        count[u.doc_id] = count.get(u.doc_id, 0) + 1
        tokens[u.source] = tokens.get(u.source, 0) + u.tokens
    assert set(count) == set(range(2000)) and max(count.values()) <= 3
    assert all(count[i] == 1 for i in range(2000) if i % 10)
    small = sum(t for i, t in ((i, -(-len(r[1]) // 4) + 1) for i, r in enumerate(rows)) if i % 20 == 10)
    assert tokens["small"] == pytest.approx(3 * small, rel=0.02)
    blocks = {}
    for u in uses:
        blocks.setdefault(u.block, []).append(u)
    shares = [sum(u.tokens for u in b if u.source == "big") / sum(u.tokens for u in b) for b in blocks.values()]
    assert max(shares) - min(shares) < 0.03
    assert all(sorted(u.place for u in b) == list(range(1, len(b) + 1)) for b in blocks.values())


def test_mixing_meets_an_entropy(spark):
    import math

    rows = [(i, "x" * 39, "a" if i % 8 else "b") for i in range(4000)]
    uses = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), Mix(entropy=0.6)).collect()
    share = sum(u.source == "a" for u in uses) / len(uses)
    assert -share * math.log(share) - (1 - share) * math.log(1 - share) == pytest.approx(0.6, abs=0.01)


def test_fingerprints_follow_the_texts(spark, docs, texts):
    got = {r.doc_id: r for r in edited_fingerprints(docs).collect()}
    ids = sorted(got)
    assert len(ids) == len(texts)
    for n, (i, text) in enumerate(zip(ids, texts)):
        text, after = text or "", texts[(n + 1) % len(texts)] or ""
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + after[:quarter]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1
        if edited == text:
            assert got[i].near_edited == 1 and got[i].fingerprint == got[i].edited_fingerprint
        if len(text.split()) > 5000:
            split = [[t[j:j + 5] for j in range(len(t) - 4)] for t in (text.split(), edited.split())]
            a, b = ({tuple(s) for s in side} for side in split)
            assert got[i].near_edited == pytest.approx(len(a & b) / len(a | b), abs=0.1)


def test_sketches_estimate_containment_of_a_short_text_in_a_long_one(spark):
    from planflow.llm.sketches import containment

    rng = random.Random(3)
    long = words(rng, 5000)
    part = " ".join(long.split()[1000:1400])
    pair = spark.createDataFrame([(part, long)], "part string, whole string")
    row = with_sketch(with_sketch(pair, "part", "a"), "whole", "b").select(
        containment("a", "b").alias("inside"), containment("b", "a").alias("back")).first()
    assert row.inside == 1 and row.back == pytest.approx(0.08, abs=0.05)


PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li>Menu</li></ul></nav>
<div class="ad">Buy</div><article><h1>Head &amp; line</h1><p>One  <b>two</b><br>three<p>Fo&uuml;r
{box}<div class="comments"><p>First!</p></div><script>"<p>no</p>"</script></article><footer>End</footer></body></html>"""


def test_main_text_of_a_page():
    assert main_text(PAGE.format(box="")) == "Head & line\n\nOne two three\n\nFoür"
    assert main_text(None) == main_text("") == main_text("<p> </p><!-- x") == ""
    assert main_text("<body><p>No article<div>but text</div><aside>side</aside>") == "No article\n\nbut text"


def test_subtrees_that_recur_on_a_site_are_removed(spark):
    box = "<div><p>Read our other site</p></div>"
    rows = [(i, "http://a.example/x", PAGE.format(box=f"</p>{box}<p>Number {i}</p>"), 1) for i in range(12)]
    rows += [(20, "http://b.example/", PAGE.format(box=f"</p>{box}"), 1), (21, None, None, 1)]
    got = {r.page_id: r.text for r in extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string, subtrees int")).collect()}
    start = "Head & line\n\nOne two three\n\nFoür"
    assert got == {i: f"{start}\n\nNumber {i}" for i in range(12)} | {20: f"{start}\n\nRead our other site", 21: ""}


def test_site_template_goes_from_short_pages_that_it_fills(spark):
    box = f"<div><p>{'Read our other sites. ' * 10}</p></div>"
    rows = [(i, "http://a.example/x", f"<body><p>{f'Number {i} ' * 90}</p>{box}</body>") for i in range(12)]
    rows.append((20, "http://a.example/y", f"<body>{box}<p>Short</p></body>"))
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Number {i} " * 89 + f"Number {i}" for i in range(12)} | {20: "Short"}


def test_repeated_passages_go_on_across_blank_lines(spark):
    paragraphs = [f"paragraph {i} " + "w " * 28 for i in range(3)]
    rows = [(1, "start\n\n" + "\n\n".join(paragraphs)), (2, "other\n\n" + "\n \r\n".join(paragraphs) + "\n\nlast"),
            (3, "\n\n" + "\n".join(paragraphs) + "\n"), (4, "\n\nother\n")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "other\n\nlast", 3: "", 4: rows[3][1]}


def test_later_copies_of_passages_go(spark):
    passage = "\n".join(f"line {i} " + "w " * 16 for i in range(3))
    rows = [
        (1, f"start\n{passage}\nend"), (2, f"other\n{passage}\nend"), (3, passage), (4, "end\nstart"), (5, None), (6, ""),
        (7, "\n".join(passage.split("\n")[:2])),
    ]
    got = {r.doc_id: (r.text, r.removed_lines)
           for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == (rows[0][1], 0) and got[3] == ("", 3) and got[4] == ("end\nstart", 0)
    assert got[2] == ("other", 4)  # the shared last line belongs to the passage here
    assert got[5] == got[6] == ("", 0)
    assert got[7] == (rows[6][1], 0)  # 36 words: too short a passage


def test_fixity_audit_finds_each_damaged_record(spark):
    rows = [(i, f"http://h/{i}", None if i == 5 else "x" * (i * 37 % 5000)) for i in range(1200)]
    records = archive_records(spark.createDataFrame(rows, "page_id long, url string, html string")).cache()
    at = {r.record_id: (r.file, r.offset) for r in records.select("record_id", "file", "offset").collect()}
    theirs = records.where("record_id not in (7, 1199)").selectExpr(
        "file", "offset", "case when record_id = 900 then cast('damaged' as binary) else content end as content")
    found = {tuple(r) for r in audit_replicas(records, theirs).collect()}
    assert found == {(*at[7], "missing"), (*at[1199], "missing"), (*at[900], "altered")}
    assert audit_replicas(records, records).isEmpty()
    assert audit_replicas(records.limit(0), theirs.limit(0)).isEmpty()


def held_out(scores, labels):
    """Share of the odd ids, whose labels were not given, that fall on the right side of one half."""
    odd = [(scores[i], y) for i, y in labels.items() if i % 2]
    return sum((s >= 0.5) == (y == 1) for s, y in odd) / len(odd)


@pytest.mark.parametrize("train, score, bad", [(train_quality, score_quality, "noise"), (train_toxicity, score_toxicity, "insult")])
def test_classifiers_on_held_out_documents(spark, train, score, bad):
    rng = random.Random(5)
    rows, labels = [], {}
    for i in range(400):
        text, marked = words(rng, rng.randint(20, 200)), zlib.crc32(str(i).encode()) % 3 == 0
        if marked and bad == "noise":
            text = re.sub(r" ", " ###$$ ", text)
        elif marked:  # invented insults that share a stem
            split = text.split()
            for _ in range(3):
                split.insert(rng.randrange(len(split)), "zorpwug" + rng.choice("abcdefghij") * 2)
            text = " ".join(split)
        rows.append((i, text))
        labels[i] = int(marked)
    rows += [(1000, None), (1001, ""), (1002, "word " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    given = spark.createDataFrame([(i, y) for i, y in labels.items() if i % 2 == 0] + [(5000, None)], "doc_id long, y int")
    scores = {r.doc_id: r.score for r in score(docs, train(docs, given, "y")).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert held_out(scores, labels) > 0.95
    unlabelled = score(docs, train(docs, given.limit(0), "y"))
    assert {r.score for r in unlabelled.collect()} == {0.5}


def test_insults_anywhere_in_a_long_token_are_seen():
    odds = [0.0] * BUCKETS
    for bucket in subwords("zorpwug"):  # an invented insult
        odds[bucket] = 1.0
    for before in range(120):
        token = "\u3042" * before + "zorpwug" + "\u3042" * 50
        assert worst_window(token, WordOdds(np.array(odds))) > 0
    assert worst_window("\u3042" * 170, WordOdds(np.array(odds))) == 0
