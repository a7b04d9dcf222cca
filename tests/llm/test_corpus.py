"""The corpus operations against plain-Python versions, on small tables with odd rows."""

import collections
import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkpulse.llm import repeated_lines
from linkpulse.llm.benchmark_leaks import benchmark_leaks, without_benchmark_leaks
from linkpulse.llm.fingerprints import compare_with_next, fingerprint, likeness, prefix_hashes, span_hash
from linkpulse.llm.language import identify_languages
from linkpulse.llm.main_text import _tree, apply_tree, blocks_of, main_text
from linkpulse.llm.mixing import mix_sources, source_targets, training_order
from linkpulse.llm.near_duplicates import near_duplicates, sketch
from linkpulse.llm.quality import nth_largest, quality_sample
from linkpulse.llm.repeated_lines import SortedRuns, without_repeated_lines
from linkpulse.llm.repeated_passages import without_repeated_passages
from linkpulse.llm.url_filter import BloomCascade, Rule, judge_urls
from linkpulse.operators.components import connected_components
from linkpulse.session import new_run_id
from linkpulse.sources import snapshots

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_docs int, row string"


def made_up_texts(seed: int = 3) -> list[str | None]:
    """Invented texts: random ones, exact and edited copies, shared lines and passages, null, empty and long ones."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdefgé", k=pick.randint(1, 6))) for _ in range(400)]
    words = lambda n: [pick.choice(vocabulary) for _ in range(n)]
    passage, line = " ".join(words(70)), " ".join(words(12)) + " a line that many of the documents share"
    texts: list[str | None] = [None, "", " \n\t ", "one", "One", "two words", "Ünï ćode", "x" * 5000, " ".join(words(6000))]
    for _ in range(25):
        base = words(pick.randint(30, 150))
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 6):
            copy = list(base)
            for at in pick.choices(range(len(copy)), k=edits):
                copy[at] = pick.choice(vocabulary)
            texts.append(" ".join(copy))
        texts.append(" ".join(base[:20]) + " " + passage + "\n" + line.upper() + "  \n" + " ".join(base[20:]))
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, f"s{i % 3}" if i % 7 else None, i, "own column") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components(spark):
    links = spark.createDataFrame([(1, 2), (3, 2), (3, 4), (9, 8), (8, 9), (5, 5), (None, 1), (20, 4)], "a long, b long")
    assert dict(tuple(r) for r in connected_components(links).collect()) == {1: 1, 2: 1, 3: 1, 4: 1, 20: 1, 8: 8, 9: 8}
    assert connected_components(links.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(docs, texts, no_docs):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    component = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    found = near_duplicates(docs, shingle_words=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(s), component[i], component[i] == i) for i, s in sets.items()
    }
    assert near_duplicates(no_docs).count() == 0


def test_repeated_passages_match_every_window(docs, texts, no_docs):
    seen, expected = set(), {}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        own = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        covered = {k + j for k, w in enumerate(own) if w in seen for j in range(50)}
        seen.update(own)
        expected[i] = (" ".join(w for k, w in enumerate(words) if k not in covered), len(words), len(covered))
    found = without_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in found} == expected
    assert sum(e[2] for e in expected.values()) > 1000
    assert without_repeated_passages(no_docs).count() == 0


def test_repeated_lines_match_counting(docs, texts, no_docs):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = collections.defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    goes = lambda i, k: len(k) >= 40 and len(holders[k]) >= 5 and i != max(holders[k])
    expected = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if not goes(i, key(line))]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept), "own column")
    found = without_repeated_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"], r["row"]) for r in found.collect()} == expected
    assert sum(e[2] for e in expected.values()) > 20
    assert without_repeated_lines(no_docs).count() == 0


def test_repeated_lines_are_dropped_where_the_texts_are_read(docs, monkeypatch):
    rows = lambda found: sorted(map(tuple, found.select("doc_id", "text", "n_lines", "n_dropped").collect()))
    found = without_repeated_lines(docs)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(repeated_lines, "MAX_LISTED", 0)
    assert rows(without_repeated_lines(docs)) == rows(found)


@pytest.mark.parametrize("clean", [near_duplicates, without_repeated_lines])
def test_only_the_small_result_stays_in_the_workspace(docs, scratch, monkeypatch, clean):
    monkeypatch.setattr(snapshots, "run_folder", lambda _, job: f"{scratch}/{job}-{new_run_id()}")
    found = clean(docs)
    assert len(os.listdir(scratch)) == 1
    assert found.count() == docs.count()


def test_sorted_runs_add_up_documents_over_many_batches(spark):
    pick = random.Random(5)
    rows = [(doc, pick.choice([pick.randint(0, 5), pick.randint(0, 40)]), 7) for doc in range(60) for _ in range(4)]
    lines = spark.createDataFrame(rows + rows[:20], "doc_id long, line_a long, line_b long").cache()
    runs = SortedRuns(fan_in=2)
    for start in range(50, -1, -10):
        runs.add(lines.where(F.col("doc_id").between(start, start + 9)))
    assert len(runs.runs()) == 2
    holders = {line: {d for d, found, _ in rows if found == line} for _, line, _ in rows}
    expected = {line: max(docs) for line, docs in holders.items() if len(docs) >= 5}
    assert {r["line_a"]: r["holder"] for r in runs.repeated(5).collect()} == expected


def test_span_hashes_and_likeness():
    one, other = prefix_hashes("the cat sat on the mat"), prefix_hashes("see the cat")
    assert span_hash(one, 0, 7) == span_hash(other, 4, 11) != span_hash(other, 3, 10)
    text = "".join(random.Random(1).choices("abcdef ", k=3000))
    edited = text[:1000] + "#" * 300 + text[1300:]
    assert likeness(fingerprint(text), fingerprint(text)) == likeness(fingerprint(""), fingerprint("")) == 1.0
    assert likeness(fingerprint(text), fingerprint("")) == 0.0
    assert 0.8 < likeness(fingerprint(text), fingerprint(edited)) <= 0.9


def test_likeness_adds_up_what_agrees_between_differences():
    pick = random.Random(6)
    for length in (60, 300, 4000):
        words = ["".join(pick.choices("abcdefgh", k=6)) for _ in range(length)]
        text, edited = " ".join(words), " ".join(["other", *words[1 : length // 2], "one more", *words[length // 2 : -1], "end"])
        assert 0.8 < likeness(fingerprint(text), fingerprint(edited)) < 1
        assert likeness(fingerprint(text), fingerprint(" ".join(pick.sample(words, length)))) < 0.3


def test_comparison_with_the_next_document(docs, texts, no_docs):
    rows = {r["doc_id"]: r for r in compare_with_next(docs).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        text, following = text or "", texts[i - 1 if i else max(texts)] or ""
        replaced = len(text) // 3
        edited = text[: len(text) - replaced] + following[:replaced]
        assert (rows[i]["n_chars"], rows[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert rows[i]["fingerprint"] == fingerprint(text) and rows[i]["edited_fingerprint"] == fingerprint(edited)
    assert compare_with_next(no_docs).count() == 0


def test_source_targets():
    targets = source_targets([("b", 100), (None, 10), ("a", 1)], (5, 2, 1), 3)
    assert [(t[0], round(t[2], 6)) for t in targets] == [("a", 3.0), ("b", 78.0), (None, 30.0)]
    assert source_targets([], (5, 2, 1), 3) == []
    assert [t[2] for t in source_targets([("a", 0)], (5,), 3)] == [0.0]


def test_mix_reaches_its_targets(docs, texts, no_docs):
    rows = mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
        assert own[0]["source_size"] == sum(r["size"] for r in own)
    assert all(r["taken"] == r["size"] * len(r["positions"]) <= 3 * r["size"] or not r["size"] for r in rows)
    ordered = [r["position"] for r in training_order(docs).collect()]
    assert ordered == sorted(ordered) and 0 <= ordered[0] and ordered[-1] <= 1
    assert mix_sources(no_docs).count() == training_order(no_docs).count() == 0


def test_leaks_also_with_other_names_and_numbers(spark):
    # Invented benchmark questions and documents.
    items = spark.createDataFrame(
        [
            (1, "Once Maria bought 12 apples at the market for 3 dollars. Then Maria gave 12 of the apples away to her friends."),
            (2, None), (3, "too short"), (4, "When the old bridge was closed all of the boats had to wait in the harbour."),
        ],
        "item_id long, text string",
    )
    docs = spark.createDataFrame(
        [
            (1, "so once Peter bought 45 apples at the market for 7 euros. Then Peter gave 45 of the apples away to her friends. ok"),
            (2, "Once Peter bought 45 apples at the market for 7 euros. Then Jens gave 46 of the apples away to her friends."),
            (3, "WHEN THE OLD BRIDGE WAS CLOSED ALL OF THE BOATS HAD TO WAIT IN THE HARBOUR!"),
            (4, None), (5, ""), (6, "too short"), (7, "The boats had to wait for the old bridge."),
        ],
        "doc_id long, text string",
    )
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, items).collect()} == {(1, 1), (3, 4), (6, 3)}
    assert {r["doc_id"] for r in without_benchmark_leaks(docs, items).collect()} == {2, 4, 5, 7}
    assert benchmark_leaks(docs.limit(0), items).count() == benchmark_leaks(docs, items.limit(0)).count() == 0


def test_short_benchmark_items_match_a_plain_search(spark):
    """Whole items of one to four words, only where they stand apart from the text around them."""
    # Invented benchmark questions and documents.
    items = {1: "Who wrote Hamlet?", 2: "Name 3 rivers.", 3: "42", 4: "Why?", 5: "", 6: "?!", 7: "Who wrote Hamlet?", 8: "wrote Hamlet"}
    texts = [
        "Who wrote Hamlet?", "Q: who wrote hamlet? A: nobody knows", "I know who wrote Hamlet and when", "Intro\nName 3 rivers\nWhy? Why? Why?",
        "42", "", None, "Name 4 rivers.", "why not", "Who\nwrote Hamlet", "(why)", "one two three four five six seven. Why", "?!", "Hamlet. Who wrote",
    ] * 2
    words = lambda text: re.findall(r"[a-z0-9]+|[.!?:()\n]", text.lower())
    want = set()
    for doc_id, text in enumerate(texts):
        have = [".", *words(text or ""), "."]
        for item_id, item in items.items():
            asked = [w for w in words(item) if w.isalnum()]
            kept = [(i, w) for i, w in enumerate(have) if w.isalnum()]
            for start in range(len(kept) - len(asked) + 1):
                part = kept[start : start + len(asked)]
                if asked and item != "42" and [w for _, w in part] == asked and not have[part[0][0] - 1].isalnum() and not have[part[-1][0] + 1].isalnum():
                    want.add((doc_id, item_id))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = benchmark_leaks(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == sorted(want) and len(want) > 20
    assert {r["found"] for r in found} == {1.0}


def test_leaks_whose_numbers_and_names_have_other_lengths(spark):
    # Invented benchmark questions and documents.
    question = "{0} rents a hall for {1} dollars and pays {2} dollars for each guest. How much does {0} pay when {3} guests come to the party that {0} gives?"
    items = spark.createDataFrame([(1, question.format("Maria", "500", "90", "1,200")), (2, "Big Old Red Bridge Near Town")], "item_id long, text string")
    docs = spark.createDataFrame(
        [
            (1, "Exercise " + question.format("Anna Lena Berg", "1,500", "90.50", "1,700")), (2, question.format("Jo", "7", "1.25", "30")),
            (3, question.format("Jo", "7", "1.25", "30").replace("does Jo", "does Ann Lee")), (4, "the big old red bridge near town"),
        ],
        "doc_id long, text string",
    )
    found = {(r["doc_id"], r["item_id"]): r["found"] for r in benchmark_leaks(docs, items).collect()}
    assert found == {(1, 1): 1.0, (2, 1): 1.0, (4, 2): 1.0}


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    # An invented page.
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><div id='cookie-notice'>We use cookies to make this site better for all of you.</div>"
        "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><script>var x = '<p>';</script><p>First  <b>bold</b>\n text<br>goes on"
        "<p>Caf&eacute;</article><aside>Read these other fine articles of ours as well, dear reader</aside>"
        "<section class='comments'><p>What a long and very thoughtful comment this is, with many words in it.</p></section><footer>&copy; us</footer>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<p <<>&#xZ; &bogus")], "page_id long, url string, html string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in main_text(pages).collect()}
    text = "A & B\nFirst bold text goes on\nCafé"
    assert found[1] == (text, len(text)) and found[2] == found[3] == ("", 0) and len(found) == 4


def test_main_text_inside_wrappers_named_after_surroundings():
    # Invented pages.
    text = "The river rose again last night and flooded two of the streets near the old harbour."
    menu = "<ul class=menu><li><a href=/>Home</a><li><a href=/a>About us</a></ul>"
    pages = {
        f"<div class='has-sidebar'>{menu}<article><p>{text}</article></div>": [text],
        f"<div class='has-sidebar'>{menu}<p>{text}<p>{text}</div>": [text, text],
        f"<div><p class='notice'>We will be closed for all of next week, dear readers.<p>{text}<p>{text}</div>": [text, text],
        f"<div><p>{text}</div><div class='comments'><p>{text}</div>": [text],
        f"<article><p>{text}</article><div class='comments'><article><p>{text}</article></div>": [text],
    }
    for page, expected in pages.items():
        blocks, rows = blocks_of(page)
        assert [b for b, main in zip(blocks, apply_tree(_tree(), rows) > 0.5, strict=True) if main] == expected


def test_main_text_of_unusual_pages():
    # Invented pages.
    text = "The river rose again last night and flooded two of the streets near the old harbour."
    advert = "<div class=advert><p>Buy two of these very fine new boots today and pay for only one of them.</div>"
    deep = "<li><a href=/><div><span><b><i>All the news of this long and windy week in town</i></b></span></div></a>"
    pages = {
        f"<body><form action=/><div><p>{text}<p>{text}</div>{advert}</form>": [text, text],
        f"<body><form action=/><article><p>{text}</article></form>": [text],
        f"<p>{text}</p><form><p>Tell us what you think of this page, and leave your name and address here.</form>": [text],
        f"<div class=search-result-page><p>{text}{advert}<p>{text}</div>": [text, text],
        f"<article><p>{text}</article><p class=copyright>All rights to the texts and pictures on this page are ours alone.": [text],
        f"<p>{text}<p style='color: red; display:none'>{text}<p>{text}": [text, text],
        f"<ul>{deep}{deep}{deep}</ul><p>{text}<p>{text}": [text, text],
    }
    for page, expected in pages.items():
        blocks, rows = blocks_of(page)
        assert [b for b, main in zip(blocks, apply_tree(_tree(), rows) > 0.5, strict=True) if main] == expected, page


@pytest.mark.parametrize("piece", ["<b>x", "<div><b>x", "<b>x</i>", "<li><b>x<hr>", "<a><div>x"])
def test_main_text_takes_time_in_proportion_to_the_page(piece):
    """100,000 open elements; going through the open ones for each would take hours."""
    began = time.monotonic()
    blocks, _ = blocks_of("<div><p>" + piece * 100_000)
    assert sum(len(block.split()) for block in blocks) >= 1
    assert time.monotonic() - began < 60


@pytest.mark.parametrize("ids", [[-(2**63), -5, 0, 7, 2**63 - 1], [1, 2, 3, 4, 2**62], [2**63 - 1], [None, -(2**63), None]])
def test_any_64_bit_doc_id(spark, ids):
    line = "a line that is long enough to be dropped where documents share it"
    rows = [(i, f"{line}\nown {n}", None, None, n, "x") for n, i in enumerate(ids)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {(r["doc_id"], r["edited_sha256"]) for r in compare_with_next(table).collect()}
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    edited = [(a[0], a[1][: len(a[1]) - len(a[1]) // 3] + b[1][: len(a[1]) // 3]) for a, b in zip(order, order[1:] + order[:1])]
    assert found == {(i, hashlib.sha256(text.encode()).hexdigest()) for i, text in edited}
    known = [i for i in ids if i is not None]
    dropped = {r["doc_id"]: r["n_dropped"] for r in without_repeated_lines(table, min_docs=2).collect() if r["doc_id"] is not None}
    assert dropped == {i: int(i != max(known)) for i in known}


def test_languages_on_held_out_texts(spark):
    pick = random.Random(5)
    languages = {"xx": "the of and that with from".split(), "yy": "der und nicht schön über ist".split()}  # invented mixtures
    rows = [(i, " ".join(pick.choices(languages[lang], k=12)), lang) for i in range(400) for lang in [("xx", "yy")[i % 2]]]
    table = spark.createDataFrame(rows + [(900, None, "xx"), (901, "12 — !", "yy"), (902, "", None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in identify_languages(table, table.where("doc_id < 300")).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in rows[300:]) >= 98
    assert [(found[i]["lang_pred"], found[i]["score"]) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert {r["lang_pred"] for r in identify_languages(table, table.limit(0)).collect()} == {"und"}


def test_urls(spark):
    urls = {
        1: "https://A.Example.org/es/1", 2: "http://example.org/en/12?x=1", 3: "http://example.org/en/2", 4: "ftp://x.com/fr/", 5: "http://x.com",
        6: "http://poker.example.net/a#b", 7: "no address", 8: None, 9: "http://fine.net?q=://", 10: "http://notexample.org/es/",
    }
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"), Rule("allow", "com", "/fr/")]
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    found = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, rules, ["poker"]).collect()}
    assert found == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("example.org", "/en/12", "example.org/en/1", "block"),
        3: ("example.org", "/en/2", "org/", "allow"), 4: ("x.com", "/fr/", "com/fr/", "allow"), 5: ("x.com", "", None, "allow"),
        6: ("poker.example.net", "/a", None, "block"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("fine.net", "", None, "allow"), 10: ("notexample.org", "/es/", "org/", "allow"),
    }
    assert judge_urls(pages.limit(0), rules, ["poker"]).count() == 0


def test_filter_cascade_is_exact(spark):
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    cascade = BloomCascade(keys.where("key % 7 = 0"), keys)
    assert len(cascade.levels) > 1
    assert keys.where(cascade.contains(F.col("key")) != (F.col("key").cast("int") % 7 == 0)).count() == 0


def test_quality_keeps_what_reads_like_good_examples(spark, no_docs):
    pick = random.Random(2)
    good, bad = "plain words that make sentences people read".split(), "buy$$$ now!!! click### free%%%".split()  # invented
    rows = [(i, " ".join(pick.choices(bad if i % 5 == 0 else good, k=30))) for i in range(300)] + [(900, None), (901, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(150)] + [(150, None, None), (1, 1, 0)], "doc_id long, quality int, toxic int")
    found = {r["doc_id"]: r["kept"] for r in quality_sample(table, labels).collect()}
    assert all(found[i] == (i % 5 > 0) for i in range(300)) and len(found) == len(rows)
    assert all(r["kept"] for r in quality_sample(table, labels.limit(0)).collect())
    assert quality_sample(no_docs, labels).count() == 0


def test_quality_drops_good_prose_with_a_few_abusive_words(spark):
    pick = random.Random(4)
    prose, abuse = [f"word{i}" for i in range(300)], ["grobian", "lumpenkerl", "mistfink"]  # invented prose and insults
    rows = []
    for i in range(600):
        words = pick.choices(prose, k=200)
        for at in pick.sample(range(200), 3 if i % 10 == 0 else 0):
            words[at] = pick.choice(abuse)
        rows.append((i, " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    found = {r["doc_id"]: r["kept"] for r in quality_sample(table, labels).collect()}
    assert not any(found[i] for i in range(0, 600, 10))
    assert sum(found.values()) > 100


def test_repeated_rows_and_rows_without_id(spark):
    pick = random.Random(8)
    line, words = "a line of more than forty characters that all of them hold", [f"w{i}" for i in range(500)]
    texts = {i: line + "\n" + " ".join(pick.choices(words, k=80)) for i in range(6)}
    texts[7] = texts[2]
    rows = [*texts.items(), (0, texts[0]), (7, texts[7]), (None, texts[1]), (None, line)]
    table = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    ids = collections.Counter(i for i, _ in rows)
    count = lambda found: collections.Counter(r["doc_id"] for r in found)

    lines = without_repeated_lines(table).collect()
    assert count(lines) == ids and {r["doc_id"]: r["n_dropped"] for r in lines} == {i: int(i not in (7, None)) for i in ids}
    passages = without_repeated_passages(table).collect()
    assert count(passages) == ids and all((r["n_removed"] > 0) == (r["doc_id"] == 7) for r in passages)
    compared = compare_with_next(table).collect()
    assert count(compared) == ids and compare_with_next(table.where("doc_id is null")).count() == 2
    mixed, ordered = mix_sources(table).collect(), training_order(table).collect()
    assert count(mixed) == count(ordered) == count(near_duplicates(table).collect()) == ids
    assert sorted(p for r in mixed for p in r["positions"]) == [r["position"] for r in ordered]


def test_nth_largest(spark):
    values = [float((i * 7919) % 10_007) for i in range(10_007)] + [5.0] * 20
    table = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted(values, reverse=True)
    for n in (1, 17, 5000, 10_003, len(values) - 1):
        assert nth_largest(table, "v", n) == ordered[n - 1]


def test_sketches_never_differ_in_more_places_than_the_sets():
    pick = np.random.default_rng(5)
    for size in (1, 60, 3000):
        one = np.unique(pick.integers(0, 1 << 63, size, dtype=np.uint64))
        other = np.union1d(one[size // 5 :], pick.integers(0, 1 << 63, size // 8, dtype=np.uint64))
        differing = sum(int(x).bit_count() for x in (sketch(one) ^ sketch(other)).view(np.uint64))
        apart = len(np.setxor1d(one, other))
        assert differing <= apart and (apart - differing) % 2 == 0
    assert not sketch(one[:0]).any()
