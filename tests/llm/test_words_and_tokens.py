"""Token alignment, spelling variants and decontamination against brute force, on small rows made up here."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from planflow.llm import sketches
from planflow.llm.decontamination import benchmark_hits
from planflow.llm.repeated_lines import remove_repeated_lines
from planflow.llm.sketches import edited_fingerprints, merged, with_sketch
from planflow.llm.spelling_variants import spelling_variants
from planflow.llm.token_alignment import default_files, tokenizer_agreement
from planflow.llm.web_text import main_text

#: Columns that clash with names the operators use themselves.
DOCS = "doc_id long, text string, n long, word string, links string, _row string, items string"


def table(spark, rows, schema=DOCS):
    return spark.createDataFrame([(i, t, 1, "w", None, "r", "x") for i, t in rows], schema).repartition(3)


# -- token alignment


def token_bytes():
    """Ids and bytes of a text's tokens on both sides, by the vocabulary files themselves."""
    import sentencepiece

    folder = os.environ["TOKENIZER_DIR"]
    ranks = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ranks.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=default_files().pieces)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}

    def a_side(text):
        return [(i, bytes(letters[c] for c in ranks.id_to_token(i))) for i in ranks.encode(text, add_special_tokens=False).ids]

    def b_side(text):
        found = [(i, pieces.id_to_piece(i)) for i in pieces.encode(text)]
        return [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("\u2581", " ").encode()) for i, p in found]

    return a_side, b_side


def aligned(text, sides):
    """Groups of (ids of a, ids of b), straight from the byte ends."""
    if not text:
        return []
    spelt = b" " + text.encode()
    a, b = sides[0](" " + text), sides[1](text)
    if b"".join(t for _, t in a) != spelt or b"".join(t for _, t in b) != spelt:
        return []
    groups, ends = [], []
    for side in (a, b):
        at, found = 0, []
        for _, token in side:
            at += len(token)
            found.append(at)
        ends.append(found)
    low = 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple([i for (i, _), end in zip(side, found) if low < end <= cut] for side, found in zip((a, b), ends)))
        low = cut
    return groups


def test_token_alignment_equals_brute_force(spark):
    rng = random.Random(2)
    syllables = ["the", "ing", "tion", "co", "ra", "zz", "É", "ñ", "1", "...", "日本", "😀"]
    texts = [" ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(1, 60)))
             for _ in range(40)]
    texts += [None, "", " ", "two  spaces ", "\ttab\nline\r\n", "\u2581 mark", "<|endoftext|> </s> <0x41>", "ab" * 3000, "-" * 997,
              texts[0], texts[0], "the same the same the same", "\x00 null byte"]
    rows = list(enumerate(texts)) + [(None, texts[1]), (0, texts[0])]
    sides = token_bytes()
    groups = [aligned(t, sides) for _, t in rows]
    links = [Counter((x, y) for a, b in found for x in a for y in b) for found in groups]
    count = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    expected = Counter()
    for (i, _), found, linked in zip(rows, groups, links):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        expected[(
            i, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), sum(linked.values()),
            sum(n for pair, n in linked.items() if count[pair] == most[pair[0]]), sum(n * count[pair] for pair, n in linked.items()),
            hashlib.sha256(text.encode()).hexdigest() if found else "")] += 1
    for shared in (1 << 20, 20):  # all id pairs shared with every task, or only the most frequent
        assert Counter(map(tuple, tokenizer_agreement(table(spark, rows), default_files(), shared_pairs=shared).collect())) == expected


# -- decontamination


def test_benchmark_hits_equal_brute_force(spark):
    rng = random.Random(4)
    vocabulary = ["a", "b", "C", "dé", "7"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n"]) for _ in range(n))

    items = [(i, text(rng.choice([4, 5, 9, 12]))) for i in range(30)]
    items += [(30, None), (31, "--"), (32, items[0][1]), (None, text(5)), (33, text(2600))]
    docs = [(i, text(rng.randint(0, 80))) for i in range(40)] + [(40, None), (None, text(30)), (41, items[-1][1]), (0, "a b")]
    docs.append((42, "x " * 50 + items[3][1].upper().replace("É", "é") + " y" * 50))

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    def windows(t, size=5):
        found = words(t)
        return {tuple(found[i:i + size]) for i in range(max(len(found) - size, 0) + 1)} if found else set()

    expected = Counter()
    for i, t in docs:
        found, hit, owners = words(t), set(), set()
        for item, passage in items:
            for window in windows(passage):
                at = [j for j in range(len(found) - len(window) + 1) if tuple(found[j:j + len(window)]) == window]
                hit.update(k for j in at for k in range(j, j + len(window)))
                if at:
                    owners.add("" if item is None else str(item))
        expected[(i, len(found), len(hit), ",".join(sorted(owners)))] += 1
    benchmark = spark.createDataFrame([(i, t, "h") for i, t in items], "item_id long, text string, hits string")
    for part_bytes in (1 << 22, 500):  # in one part, and in several
        got = benchmark_hits(table(spark, docs), benchmark, window=5, part_bytes=part_bytes).collect()
        assert Counter(
            (r.doc_id, r.n_words, sum(h.stop - h.start for h in r.hits), ",".join(r.items)) for r in got) == expected
    assert benchmark_hits(table(spark, docs), benchmark.limit(0)).where("size(hits) > 0").isEmpty()


# -- spelling variants


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(6)
    counts = {"".join(rng.choice("abñ") for _ in range(rng.randint(1, 7))): rng.choice([1, 3, 40, 500, 6000]) for _ in range(400)}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * n:
            form[word] = best
    expected = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        expected.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    rows = [(w, n - 1, "x") for w, n in counts.items()] + [(w, 1, "y") for w in counts] + [(None, 5, "z"), ("null", None, "z")]
    words = spark.createDataFrame(rows, "word string, n long, cell string")
    for cell_words in (4096, 5):  # whole cells, and cells that are split
        got = [tuple(r) for r in spelling_variants(words, cell_words=cell_words).collect()]
        assert len(got) == len(expected) and set(got) == expected


@pytest.mark.parametrize("operator", [
    lambda docs: tokenizer_agreement(docs, default_files()), lambda docs: benchmark_hits(docs, docs, item_col="doc_id"),
    spelling_variants,
])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(table(spark, []).limit(0)).collect() == []


# -- rows that repeat an id


def test_rows_that_repeat_an_id_keep_a_row_each(spark):
    passage = "\n".join(f"line {i} has some words" for i in range(40))
    rows = [(1, passage), (1, passage), (None, passage), (2, "other"), (2, None)]
    got = remove_repeated_lines(table(spark, rows)).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter([(None, passage), (1, ""), (1, ""), (2, "other"), (2, "")])
    prints = edited_fingerprints(table(spark, rows)).collect()
    assert Counter(r.doc_id for r in prints) == Counter(i for i, _ in rows)


def test_merged_sketches_hold_all_hashes_of_both_texts_up_to_their_bound(spark, monkeypatch):
    rng = random.Random(8)
    texts = [" ".join(str(rng.random()) for _ in range(n)) for n in (3, 30, 60, 3000)]
    pairs = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    united = with_sketch(with_sketch(pairs, "a", "x"), "b", "y").select("a", "b", merged("x", "y").alias("m")).collect()
    monkeypatch.setattr(sketches, "LEAST_KEPT", 10 ** 6)  # keeps every hash
    whole = {r.a: set(r.x) for r in with_sketch(pairs.select("a").distinct(), "a", "x").collect()}
    for row in united:
        both = whole[row.a] | whole[row.b]
        assert row.m == sorted(h for h in both if h <= row.m[-1])
        assert len(row.m) >= min(48, len(both))


# -- text of web pages in common layouts


@pytest.mark.parametrize("page, text", [
    ("<form id=aspnet><nav>menu</nav><article><p>One</p><p>Two</p></article></form>", "One\n\nTwo"),
    ("<div class='content has-sidebar'><main>Text</main><div class=sidebar>more</div></div>", "Text"),
    ("<main>Text<script src=x/>var a = 1;</script> goes on</main>", "Text goes on"),
    ("<main>Text <svg/>goes on</main>", "Text goes on"),
    ("<article>A long article</article><div class=comments><article>Me too</article></div>", "A long article"),
    ("<aside class=related><article>Other</article></aside><main>The text itself</main>", "The text itself"),
])
def test_layouts_around_an_article(page, text):
    assert main_text(f"<html><body>{page}</body></html>") == text
