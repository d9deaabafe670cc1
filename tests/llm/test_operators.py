"""The text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnpulse.llm import (
    fingerprints, html_text, language_id, mixing, near_duplicates, packing, passages, quality, sharding, url_rules,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, n_words string"


def documents(spark, texts, lang="en", sources=None):
    """Made-up documents, with two extra columns whose names clash with results."""
    rows = [(i, t, lang, (sources or ["a"])[i % len(sources or ["a"])], len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(rng, n, of=500):
    return " ".join(f"w{rng.randrange(of)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    base = words(rng, 120, 10**6)
    near = base.split()
    near[60] = "changed"
    shared = words(rng, 30, 10**6)
    long = words(rng, 20_000, 10**6)
    return [None, "", " \n\t ", "one", "one", base, " ".join(near), base, f"{words(rng, 40)} {shared} {words(rng, 9)}",
            f"{shared} {words(rng, 25)}", "ha " * 300, long, "é ñ\n\nü  x y\x1cz <|endoftext|>'s 1²_"]


def by_id(df, *columns):
    return {row["doc_id"]: tuple(row[c] for c in columns) for row in df.select("doc_id", *columns).collect()}


def test_near_duplicates_link_copies_and_near_copies_only(spark, odd_texts):
    groups = {k: v[0] for k, v in by_id(near_duplicates.near_duplicate_groups(documents(spark, odd_texts)), "group_id").items()}
    assert groups == {i: {4: 3, 6: 5, 7: 5}.get(i, i) for i in range(len(odd_texts))}


def test_draws_agree_as_often_as_texts_are_alike():
    rng = random.Random(1)
    import pyarrow as pa
    from learnpulse.llm.wordhash import column_words

    texts = []
    for _ in range(300):
        one = [str(rng.random()) for _ in range(200)]
        texts += [" ".join(one), " ".join(one[:160] + [str(rng.random()) for _ in range(40)])]
    row, found, times = near_duplicates.shingles(*column_words(pa.array(texts)))
    _, bands = near_duplicates.draw(row, found, times.astype(float))
    alike = 156 / (2 * 196 - 156)
    assert abs((bands[0::2] == bands[1::2]).mean() - alike**near_duplicates.BAND_DRAWS) < 0.04


def test_no_link_is_lost_between_many_edited_copies(spark):
    rng = random.Random(3)
    base, texts = words(rng, 150, 10**6).split(), []
    for i in range(160):
        text = list(base[: rng.choice([150, 150, 140, 120])])
        for _ in range(rng.randrange(8)):
            text[rng.randrange(len(text))] = f"edit{rng.randrange(40)}"
        texts.append(" ".join(text))
    factors = near_duplicates.rarity(documents(spark, texts))
    workspace = near_duplicates.Workspace(spark, "test")
    sets = workspace.save(near_duplicates.shingle_sets(documents(spark, texts)), "sets")
    held = sets.orderBy("doc_id").toArrow()["set"].combine_chunks()
    one, two = np.triu_indices(len(texts), 1)
    alike = near_duplicates.similarity(held.take(one), held.take(two), factors) >= near_duplicates.SIMILARITY
    split = sets.select(F.col("doc_id").alias("doc"), F.col("doc_id").alias("component"), (F.col("doc_id") % 3 > 0).alias("apart"))
    pairs = near_duplicates.possible_pairs(split, sets, factors, workspace)
    found = {(r["a"], r["b"]) for r in near_duplicates.verify(pairs, sets, factors).collect()}
    wanted = {(int(a), int(b)) for a, b in zip(one[alike], two[alike]) if a % 3 or b % 3}
    assert found == wanted and len(wanted) > 100
    assert pairs.count() < len(one) / 2


def test_texts_read_again_stay_where_they_lie(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MARK_PLACES", 64)  # so few that other documents share marked places
    docs = documents(spark, odd_texts)
    every = by_id(near_duplicates.shingle_sets(docs), "set")
    ids = spark.createDataFrame([(i,) for i in (3, 5, 11)], "doc_id long")
    some = near_duplicates.shingle_sets(docs.union(docs), ids)
    assert some.count() == 3 and by_id(some, "set") == {i: every[i] for i in (3, 5, 11)}
    plan = some._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan.split("Join")[1] and "Join" not in plan.split("MapInArrow")[1]


def test_words_of_a_column_take_little_more_room_than_their_text():
    import pyarrow as pa
    from learnpulse.llm.wordhash import column_words

    column = pa.array(["several words of text " * 5_000, None, "", "more of them " * 50_000])
    column_words(column)
    tracemalloc.start()
    hashes, begins = column_words(column)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert begins.tolist() == [0, 20_000, 20_000, 20_000, 170_000] == [*begins[:-1], len(hashes)]
    assert most < 12 * column.nbytes


def test_passages_match_brute_force(spark, odd_texts):
    docs = documents(spark, odd_texts)
    got = by_id(passages.remove_passages(docs), "text", "n_words", "n_removed")
    seen = set()
    for i, text in enumerate(odd_texts):
        found = (text or "").encode().split()
        gone = [False] * len(found)
        for at in range(len(found) - 19):
            run = tuple(found[at : at + 20])
            if run in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(run)
        kept = b" ".join(w for w, g in zip(found, gone) if not g)
        assert got[i][1:] == (len(found), sum(gone))
        assert passages.kept_digest(got[i][0]) == hashlib.sha256(kept).hexdigest()


def test_packing_is_a_round_trip(spark, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_documents(documents(spark, odd_texts), path, size=64).toPandas()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(odd_texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert all(zlib.crc32(x) == y for x, y in zip(pieces["ids"], pieces["ids_crc32"]))
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        ends = (sequence["offset"] + sequence["length"]).tolist()
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= 64
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 64) + 1


def test_fullest_combination_matches_all_combinations():
    rng = random.Random(3)
    for _ in range(50):
        counts = {rng.randrange(1, 30): rng.randrange(1, 4) for _ in range(5)}
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        used = packing.fullest(counts, 40)
        assert sum(length * n for length, n in used.items()) == max(s for s in sums if s <= 40)
        assert all(n <= counts[length] for length, n in used.items())


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    docs = documents(spark, [words(rng, rng.randrange(1, 60)) for _ in range(900)] + [None, ""], sources=["a", "b", "c", None])
    rows = mixing.mix_sources(docs).toPandas()
    rows["taken"] = rows["mix_size"] * rows["mix_copies"]
    sources = rows.groupby("source", dropna=False).agg({"taken": "sum", "mix_target": "first", "mix_source_size": "first"})
    assert (abs(sources["taken"] - sources["mix_target"]) <= 5).all() and rows["mix_copies"].max() <= 2
    assert abs(sources["mix_target"].sum() - 1.5 * rows["mix_size"].sum()) < 1
    again = by_id(mixing.mix_sources(docs), "mix_copies")
    assert again == {doc_id: (copies,) for doc_id, copies in zip(rows["doc_id"], rows["mix_copies"])}


def test_mix_passes_over_a_document_too_long_for_the_gap(spark):
    rng = random.Random(8)
    names = [f"s{i}" for i in range(12)]
    texts = [words(rng, rng.randrange(5, 60)) for _ in range(12 * 60)] + [words(rng, 3500) for _ in names]
    rows = mixing.mix_sources(documents(spark, texts, sources=names), weights=(1,), share=0.3, most_copies=1).toPandas()
    assert len(rows) == len(texts)
    for _, source in rows.groupby("source"):
        missing = source["mix_target"].iloc[0] - (source["mix_size"] * source["mix_copies"]).sum()
        assert abs(missing) <= source.loc[source["mix_copies"] == 0, "mix_size"].min() / 2


def test_mix_of_a_small_source_changes_documents_for_a_long_one(spark):
    """Without the one long document, a third of the target would be missing."""
    rng = random.Random(9)
    texts = [words(rng, n) for n in (46, 141, 142, 150, 189, 243, 261, 372, 453, 2065)]
    for seed in (0, 1):
        rows = mixing.mix_sources(documents(spark, texts), weights=(1,), share=0.7053, most_copies=1, seed=seed).toPandas()
        assert abs((rows["mix_size"] * rows["mix_copies"]).sum() / rows["mix_target"].iloc[0] - 1) < 0.04


def test_paragraphs_come_and_go_without_reading_the_rest(spark):
    rng = random.Random(10)
    texts = {"whole": "\n".join(words(rng, n) for n in (30, 0, 5, 80)), "part": f" {words(rng, 12)}\n\n{words(rng, 3)} ", "none": ""}
    texts["both"] = f"{texts['part']}\n{texts['whole']}"
    rows = spark.createDataFrame(list(texts.items()), "name string, text string")
    prints = {row["name"]: row["fingerprint"] for row in fingerprints.fingerprint(rows, ["name"]).collect()}
    added = fingerprints.add_paragraphs(F.lit(prints["whole"]), F.lit(prints["part"]))
    removed = fingerprints.remove_paragraphs(F.lit(prints["both"]), F.lit(prints["part"]))
    assert tuple(spark.range(1).select(added, removed).first()) == (prints["both"], prints["whole"])
    assert len(set(prints.values())) == 4


def test_shards_fit_and_split_only_where_needed(spark):
    texts = ["x" * (i % 50) for i in range(400)] + ["y" * 5000, None]
    docs = documents(spark, texts).union(documents(spark, ["z" * 90]).selectExpr("7L", "text", "lang", "source", "n_chars", "shard", "n_words").crossJoin(spark.range(50).select()))
    rows = sharding.shard_documents(docs, limit=1000).toPandas()
    assert len(rows) == 452
    shards = rows.groupby("shard").agg({"bytes": ["sum", "size"], "shard_bytes": "first"})
    assert (shards[("bytes", "sum")] == shards[("shard_bytes", "first")]).all()
    assert ((shards[("bytes", "sum")] <= 1000) | (shards[("bytes", "size")] == 1)).all()
    names = set(rows["shard"])
    assert not any(a != b and b.startswith(a) for a in names for b in names)


def test_quality_counts_and_verdict(spark):
    rng = random.Random(4)
    common = ["the", "of", "and", "to", "in", "is"]
    plain = lambda: " ".join(rng.choice(common) if rng.random() < 0.5 else "".join(rng.choice("aeioustnr") for _ in range(6)) for _ in range(90))
    texts = [plain() for _ in range(60)] + [" ".join("".join(rng.choice("QXZ#*") for _ in range(7)) for _ in range(90)), "same line here\nsame line here\n\n\n", None, "a b " * 50]
    rows = by_id(quality.score_quality(documents(spark, texts)), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert all(rows[i][-1] for i in range(60)) and not rows[60][-1] and not rows[60][-2]
    assert rows[61] == (6, 24, 0, 1, 0, True, False) and rows[62] == (0, 0, 0, 0, 0, True, False)
    assert rows[63][:5] == (100, 100, 0, 0, 100)


def plain_quality(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of a text, by their definitions."""
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
    covered = {i + j for i in range(len(found) - 4) if runs[tuple(found[i : i + 5])] > 1 for j in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_is_the_same_however_rows_are_dealt_out(spark, odd_texts):
    """Seventy made-up languages, all with a reference of their own, and one with too little text for one."""
    rng = random.Random(9)
    kinds = [[f"{chr(97 + i % 26)}{chr(97 + i // 26)}{j}" for j in range(8)] for i in range(70)]
    rows = [(i, " ".join(rng.choice(kinds[i % 70]) if rng.random() < 0.6 else f"w{rng.randrange(10**6)}" for _ in range(100)), f"l{i % 70}") for i in range(70 * 30)]
    rows += [(10_000 + i, text, "rare") for i, text in enumerate(odd_texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "character_distance", "word_distance", "kept"]
    one, many = (by_id(quality.score_quality(docs.repartition(n)), *columns) for n in (1, 64))
    assert one == many
    for doc_id, text, lang in rows:
        counts = plain_quality(text)
        failed = counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        assert one[doc_id][:6] == (*counts, failed)
        assert one[doc_id][-1] == (not failed)


def test_language_of_held_out_texts(spark):
    rng = random.Random(6)
    make = lambda parts: " ".join("".join(rng.choice(parts) for _ in range(3)) for _ in range(60))
    kinds = {"aa": ["ba", "lo", "mi"], "bb": ["str", "ung", "ke"], "cc": ["é", "ou", "que"]}
    rows = [(i, make(kinds[k]), k) for i in range(300) for k in [list(kinds)[i % 3]]] + [(300, None, "aa"), (301, "12 34", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = by_id(language_id.identify_languages(docs, F.col("doc_id") < 200), "lang_pred", "score")
    assert sum(found[i][0] == k for i, _, k in rows[200:300]) >= 98
    assert found[300] == found[301] == ("und", 0.0)


def test_every_language_is_learned(spark):
    rng = random.Random(3)
    letters = ["".join(rng.sample("abcdefghijklmnopqrstuvwxyz", 9)) for _ in range(67)]
    make = lambda kind: " ".join("".join(rng.choice(kind) for _ in range(5)) for _ in range(60))
    rows = [(i, make(letters[i % 67]), f"l{i % 67:02}") for i in range(67 * 15)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = by_id(language_id.identify_languages(docs, F.col("doc_id") < 67 * 12), "lang_pred")
    right = Counter(lang for i, _, lang in rows[67 * 12 :] if found[i] == (lang,))
    assert len(right) == 67 and right.total() >= 0.97 * 67 * 3


def test_languages_are_learned_from_whole_texts(spark):
    docs = spark.createDataFrame([(i, "same header " * 400 + "own words " * 800, "aa") for i in range(5)], "doc_id long, text string, lang string")
    stretches, labels = language_id.training_sample(docs)
    assert any(b"own words" in stretch for stretch in stretches) and any(b"same header" in stretch for stretch in stretches)
    assert set(labels) == {"aa"}


def test_page_text():
    page = """<html><head><title>T</title><script>if (a<b) x("</p>")</script></head><body>
    <div id="menu"><a href=/a>Home</a></div><header>Site</header><div class="cookie-notice">We use cookies, really.</div>
    <main><article class="post"><h1>Head</h1><p>First &amp; long, with commas,\n and   more text here.<p>Second <b>bold</b>word, yes.
    <form><input>Sign up</form><aside>Side</aside></article></main><div class="comments"><p>Nice, very nice, indeed.</p></div>
    <footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(page) == "Head First & long, with commas, and more text here. Second boldword, yes."
    assert html_text.main_text("") == "" and html_text.main_text("<div class='ad'>Buy</div") == ""
    assert html_text.main_text("<body><div><p>Cut off in the mid") == "Cut off in the mid"


ARTICLE = "".join(f"<p>Sentence {i} of the article, with commas, and enough words to matter.</p>" for i in range(6))
ARTICLE_TEXT = " ".join(f"Sentence {i} of the article, with commas, and enough words to matter." for i in range(6))


@pytest.mark.parametrize("around", [
    '<div class="elementor-widget-container">{}</div>', '<div class="left-side">{}</div>', '<form action="/page">{}<input></form>', '<div role="dialog"><div>{}</div></div>',
])
def test_page_text_where_a_side_name_holds_the_page(around):
    assert html_text.main_text(f"<body><nav>Menu</nav>{around.format(ARTICLE)}<div class=footer>End</div></body>") == ARTICLE_TEXT


@pytest.mark.parametrize("side", ["post-comments", "comment-body", "content-sidebar", "article-ad", "entry-share", "newsletter"])
def test_page_text_leaves_out_side_matter_beside_article_words(side):
    matter = f'<div class="{side}"><p>Not of the article, sadly, however long it gets, and it does get long.</p></div>'
    for page in ("<article>{}</article>", "<main>{}</main>", "<div><div>{}</div></div>"):
        assert html_text.main_text(f"<body>{page.format(ARTICLE + matter)}</body>") == ARTICLE_TEXT
    assert html_text.main_text(f"<body><article>{ARTICLE}</article><article><a href=/2>Next, a teaser</a></article></body>") == ARTICLE_TEXT


def test_page_text_with_more_comments_than_article():
    comments = "<p>I think, as a reader, that this is quite wrong, or right.</p>" * 40
    assert html_text.main_text(f'<body><div><h1>Head</h1>{ARTICLE}</div><section id="comments">{comments}</section></body>') == f"Head {ARTICLE_TEXT}"


def test_page_text_of_deep_pages_takes_linear_time():
    start = time.process_time()
    assert html_text.main_text("<div>" * 50_000 + "<p>Deep, deep down.") == "Deep, deep down."
    assert time.process_time() - start < 3


def test_page_text_keeps_short_sections():
    long = "".join(f"<p>{'Many words, and more of them. ' * 14}{i}</p>" for i in range(5))
    rest = "<section><h4>Short</h4><p>One sentence.</p></section><ul><li>First</li><li>See <a href=/x>x</a> for the rest</li></ul><table><tr><td>7</td></tr></table>"
    links = "<div><a href=/1>One page</a> <a href=/2>Another page</a></div>"
    for around in ("<main>{}</main><div>Elsewhere</div>", "<div><div>{}</div></div>"):
        found = html_text.main_text("<body>" + around.format(f"<h5>Top</h5><section>{long}</section>{rest}{links}") + "</body>")
        assert found.startswith("Top Many words,") and found.endswith("them. 4 Short One sentence. First See x for the rest 7")


def test_url_rules_and_equivalents(spark):
    urls = ["HTTP://WWW.Example.com/en/1?x", "http://b.org/x#top", "https://c.org/y", "http://d.org/z", None, "no scheme", "http://xexample.com/en/", "http://e.org/"]
    pages = spark.createDataFrame([(i, u, '<link rel="canonical" href="http://c.org/y">' if i == 1 else None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    rules = [("block", "example.com", "/en/"), ("allow", "com", "/"), ("block", "d.org", "/")]
    links = url_rules.declared_links(pages).union(spark.createDataFrame([("c.org/y", "d.org/z")], "a string, b string"))
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules, links).collect()}
    assert rows[0] == ("www.example.com", "/en/1", "example.com/en/", "block")
    assert rows[1] == ("b.org", "/x", None, "block") and rows[2][3] == "block"
    assert rows[4] == rows[5] == ("", "", None, "allow") and rows[6][2] == "com/" and rows[7][3] == "allow"


def test_declared_links_in_any_form(spark):
    addresses = {
        "page.html": "h.org/a/b/page.html", "../x": "h.org/a/x", "./": "h.org/a/b/", "../../../x/.": "h.org/x/", "?id=2": "h.org/a/b/c?id=2",
        "#top": "h.org/a/b/c?q=1", "/r/../s": "h.org/s", "//I.org": "i.org/", "https://i.org/x?u=http://j.org/": "i.org/x?u=http://j.org/",
        "http://h.org/x?page=2&amp;ref=x": "h.org/x?page=2&ref=x", "/x?a=1&copy=2&reg;&#38;&#x2F;&#0150;&no": "h.org/x?a=1&copy=2\u00ae&/\u2013&no",
        "a?next=http://j.org/": "h.org/a/b/a?next=http://j.org/",
    }
    tags = ['<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">']
    rows = [("http://h.org/a/b/c?q=1#f", tag.format(target)) for target in [*addresses, "mailto:me"] for tag in tags]
    rows.append(("http://h.org/", '<base href="/k/"><link rel=canonical href=x>'))
    found = url_rules.declared_links(spark.createDataFrame(rows, "url string, html string")).collect()
    expected = [("h.org/a/b/c?q=1", address) for address in addresses.values() for _ in tags] + [("h.org/", "h.org/k/x")]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_verdicts_reach_relative_aliases(spark):
    rows = [(1, "http://h.org/a/c", '<link rel=canonical href="../x?p=2&amp;ref=x">'), (2, "http://h.org/x?p=2&ref=x", '<meta http-equiv=refresh content="0;url=/no/">')]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.verdict for r in url_rules.judge_urls(pages, [("block", "h.org", "/no/")]).collect()} == {"block"}


def pair_cosine(one, two):
    """The exact cosine of two texts' counts of neighbouring words, which fingerprints estimate."""
    counts = []
    for text in (one, two):
        found = [w for w in re.split(r"[ \t\x0b\x0c\r]+", "\n " + text.replace("\n", " \n ") + " \n")]
        counts.append(Counter(zip(found, found[1:])))
    dot = lambda a, b: sum(n * b[k] for k, n in a.items())
    return dot(*counts) / (dot(counts[0], counts[0]) * dot(counts[1], counts[1])) ** 0.5


def test_fingerprints(spark, odd_texts):
    texts = odd_texts + ["first part\nsecond part", "second part\nfirst part"]
    rows = by_id(fingerprints.compare_with_edits(documents(spark, texts)), "n_chars", "edited_sha256", "fingerprint", "near_edited", "near_next")
    off = []
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert rows[i][:2] == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        off += [abs(rows[i][3] - pair_cosine(text, edited)), abs(rows[i][4] - pair_cosine(text, following))]
    assert np.mean(off) < 0.12 and max(off) < 0.45
    assert rows[5][2] == rows[7][2] != rows[6][2] and rows[len(texts) - 1][2] == rows[len(texts) - 2][2]


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (
        near_duplicates.near_duplicate_groups(docs), passages.remove_passages(docs), packing.pack_documents(docs, path), mixing.mix_sources(docs),
        sharding.shard_documents(docs), quality.score_quality(docs), language_id.identify_languages(docs, F.lit(True)), fingerprints.compare_with_edits(docs),
    ):
        assert result.count() == 0
