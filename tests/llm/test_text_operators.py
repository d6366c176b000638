"""Text operators against brute force, exact round trips and held-out rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from hourlake.llm import fingerprints, html_blocks, language_model, license_scan, line_joins, quality_rules, source_mix, tokens, toxicity
from hourlake.llm.byte_pairs import SPLIT_PATTERN, PrefixEncoder, TextCodec, Vocabulary, codec
from hourlake.llm.components import components
from hourlake.llm import document_joins
from hourlake.llm.document_joins import classes_and_links, join_documents, without_near_copies
from hourlake.llm.license_texts import LICENSE_TEXTS
from hourlake.llm.line_joins import remove_repeated_lines
from hourlake.llm.line_tokens import BUCKETS, LineRanks

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string"
WORDS = [a + b for a in "ba ce di fo gu ha je ki".split() for b in "lan mer nos pit ras tul vex".split()]


def words(draw: random.Random, n: int) -> str:
    return " ".join(draw.choice(WORDS) for _ in range(n))


def corpus() -> list[str | None]:
    """Distinct texts, exact and near copies, and odd rows."""
    draw = random.Random(3)
    base = ["\n".join(words(draw, draw.randint(3, 30)) for _ in range(4)) for _ in range(30)]
    near = [text.replace(text.split()[5], "other", 1) for text in base[:8]]
    return [*base, *near, base[0], base[0], base[1], None, "", " \n ", "one", words(draw, 4000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "en", None if k % 7 == 0 else f"s{k % 3}", len(text or ""), "x") for k, text in enumerate(corpus())]
    return spark.createDataFrame(rows, SCHEMA)


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a | b else 0.0


def test_line_dedup_matches_brute_force(docs):
    got = {r["doc"]: r["text"] for r in remove_repeated_lines(docs).collect()}
    before: list[set] = []
    for k, text in enumerate(corpus()):
        if text is None:
            assert got[k] is None
            continue
        left = []
        for line in text.split("\n"):
            found = set(line.lower().split())
            if not found or all(jaccard(found, other) < 0.8 for other in before):
                left.append(line)
            before.append(found) if found else None
        assert got[k] == "\n".join(left), k


def test_near_copies_of_a_line_meet_the_first_one_only(spark):
    draw = random.Random(14)
    base = words(draw, 40).split()
    copies = [" ".join(base[:k] + [f"edit{n}"] + base[k + 1 :]) for n, k in enumerate(draw.choices(range(40), k=600))]
    rows = spark.createDataFrame([*enumerate(copies)], "doc bigint, text string")
    sets = line_joins.line_sets(rows, line_joins.word_ranks(rows), 0.8).withColumn("first", F.struct("doc", "line"))
    met = line_joins.first_meetings(sets, 0.8)
    assert met.count() < 3 * 600
    left = sets.join(met.select(F.col("a").alias("first")).distinct(), "first", "left_anti")
    assert line_joins.candidate_pairs(left, sets, 0.8).count() < 3 * 600
    assert remove_repeated_lines(rows, "doc").filter("text <> ''").count() == 1


@pytest.mark.parametrize("shingles_at_once", [300, 1_000_000])
def test_document_join_matches_brute_force(docs, monkeypatch, shingles_at_once):
    monkeypatch.setattr(document_joins, "BLOCK_SHINGLES", shingles_at_once)
    got = {r["id"]: r for r in classes_and_links(*join_documents(docs)).collect()}

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(text) for text in corpus()]
    for k, own in enumerate(sets):
        links = [j for j, other in enumerate(sets) if j != k and jaccard(own, other) >= 0.8]
        assert (got[k]["n_links"] if k in got else 0) == len(links), k
    left = without_near_copies(docs)
    assert left.columns == docs.columns
    assert 30 not in {r["doc_id"] for r in left.collect()} or jaccard(sets[0], sets[30]) < 0.8
    assert without_near_copies(docs.limit(0)).count() == 0


def test_components_follow_long_chains(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(1, 20)] + [(50, 40), (60, 50)], "a bigint, b bigint")
    roots = {r["node"]: r["root"] for r in components(edges).collect()}
    assert roots == {k: 1 for k in range(2, 21)} | {50: 40, 60: 40}


def test_encoding_equals_the_published_tokenizer():
    with open(tokens.rank_file(), "rb") as file:
        ours = codec(file.read())
    theirs = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ours.vocabulary.ranks, special_tokens={})
    draw = random.Random(1)
    odd = ["", "  a  b\n\n c", "it's don't", " " * 500 + "x", "ab" * 700, "\x1c\x85　é漢😀 !!"]
    for text in odd + ["".join(draw.choice("abcde the's10\n\t .,é漢") for _ in range(200)) for _ in range(200)]:
        ids = ours.encode(text)
        assert ids.tolist() == theirs.encode_ordinary(text)
        assert ours.decode(ids) == text.encode()


def test_appends_and_edits_equal_a_fresh_encoding():
    with open(tokens.rank_file(), "rb") as file:
        vocabulary = codec(file.read()).vocabulary
    draw = random.Random(2)
    data = bytes(draw.choice(b"abcdefgh ing") for _ in range(1500))
    grown = PrefixEncoder(vocabulary, data[:700])
    grown.append(data[700:])
    assert grown.ids() == PrefixEncoder(vocabulary, data).ids()
    assert grown.replace(300, 310, b"thing") < 600
    assert grown.ids() == PrefixEncoder(vocabulary, data[:300] + b"thing" + data[310:]).ids()


def test_main_text_leaves_out_what_surrounds_it():
    page = (
        "<header>Site</header><nav><a href=/>Home</a></nav><main><h1>Title</h1><p>One &amp; two <a href=x>link</a>.<p>Three<br>four"
        '</main><div class="comments"><p>A reader says much</p></div><aside>x</aside><form>mail</form><script>"</p>"</script>'
    )
    assert html_blocks.main_text(page) == "Title One & two link. Three four"
    assert [html_blocks.main_text(x) for x in (None, "", "<p", "<script>x")] == [""] * 4


@pytest.mark.parametrize("opening", ["<form>", '<div class="with-sidebar">', '<div class="sidebar">', "<form><article>", '<div class="widget"><main>'])
def test_an_article_survives_what_wraps_the_page(opening):
    draw = random.Random(9)
    title, one, two = words(draw, 5), words(draw, 70), words(draw, 50)
    page = f"<nav><a href=/>Home</a></nav>{opening}<h1>{title}</h1><p>{one}</p><p>{two}</p>"
    assert html_blocks.main_text(page) == f"{title} {one} {two}"


def test_length_and_neighbours_decide_within_an_area():
    draw = random.Random(10)
    one, two = words(draw, 60), words(draw, 45)
    links = "".join(f"<li><a href={k}>{words(draw, 3)}</a></li>" for k in range(4))
    assert html_blocks.main_text(f"<main><p>{one}</p><ul>{links}</ul><p>{two}</p></main>") == f"{one} {two}"
    notice = f"<ul>{links}</ul><div>{words(draw, 11)}</div><ul>{links}</ul>"
    assert html_blocks.main_text(f"{notice}<div><p>{one}</p><p>{two}</p></div>") == f"{one} {two}"
    assert html_blocks.main_text(f"<form><p>{words(draw, 3)}</p><p>{words(draw, 2)}</p></form><p>{one}</p>") == one


def test_quality_rules_keep_clean_rows_and_all_columns(docs):
    left = quality_rules.keep_good_documents(docs)
    assert left.columns == docs.columns
    kept = {r["doc_id"] for r in left.collect()}
    assert set(range(30)) <= kept and not kept & {41, 42, 43, 44}
    assert quality_rules.keep_good_documents(docs.limit(0)).count() == 0


def test_small_hosts_are_shrunk_towards_the_rest(spark):
    rows = [("tiny", True)] * 2 + [("bad", True)] * 180 + [("bad", False)] * 20 + [("good", False)] * 300
    found = {r["host"]: r for r in quality_rules.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert found["bad"]["poor"] and not found["good"]["poor"]
    assert found["tiny"]["failure_rate"] < 1.0


def test_licences_are_found_in_place(spark):
    draw = random.Random(5)
    texts = [words(draw, 90) + "\n" + wording + "\n" + words(draw, 40) for wording in LICENSE_TEXTS.values()]
    rows = spark.createDataFrame([*enumerate([*texts, words(draw, 300), None, ""])], "doc_id bigint, text string")
    found = {(r["doc_id"], r["license"]) for r in license_scan.find_licenses(rows, LICENSE_TEXTS).collect()}
    assert found >= set(enumerate(LICENSE_TEXTS)) and max(k for k, _ in found) < len(texts)


def test_usual_licence_statements_are_known(spark):
    stated = {
        "Licensed under the MIT License": "MIT", "SPDX-License-Identifier: ISC": "ISC", "SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        "It is available under the Mozilla Public License 2.0": "MPL-2.0", "shared under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,"
        " compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,"
        " commercial or non-commercial, and by any means.": "Unlicense",
    }
    draw = random.Random(13)
    rows = [(k, f"{words(draw, 30)}. {text}. {words(draw, 20)}") for k, text in enumerate(stated)]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string"), LICENSE_TEXTS).collect()
    assert {(r["doc_id"], r["license"].split()[0]) for r in found} == set(enumerate(stated.values()))


def test_fingerprints_merge_and_estimate(spark):
    draw = random.Random(6)
    part, rest = words(draw, 3000), words(draw, 9000)
    row = spark.createDataFrame([(part, part + " " + rest, rest)], "a string, b string, c string").select(
        *[fingerprints.fingerprint(F.col(c)).alias(c) for c in "abc"], fingerprints.fingerprint(F.lit("")).alias("none")
    )
    found = row.select(
        fingerprints.containment(F.col("a"), F.col("b")), fingerprints.resemblance(F.col("a"), F.col("b")),
        fingerprints.resemblance(fingerprints.merged(F.col("a"), F.col("c")), F.col("b")), F.size("none"),
    ).first()
    assert found[0] > 0.99 and abs(found[1] - 0.25) < 0.08 and found[2] > 0.98 and found[3] == 0


def test_short_near_copies_look_alike(spark):
    draw = random.Random(12)
    starts = [words(draw, 30) for _ in range(200)]
    rows = spark.createDataFrame([(f"{start} {words(draw, 10)}", f"{start} {words(draw, 10)}") for start in starts], "a string, b string")
    alike = rows.select(fingerprints.resemblance(*[fingerprints.fingerprint(F.col(c)) for c in "ab"]).alias("alike"))
    assert alike.filter("alike = 0").count() <= 3


def test_mix_keeps_every_document_within_the_repeat_limit(docs):
    mixed = source_mix.mix_sources(docs, block_tokens=500, max_repeats=2.0)
    counts = mixed.groupBy("doc.doc_id").count().collect()
    assert len(counts) == docs.count() and max(r["count"] for r in counts) <= 2
    assert source_mix.mixed_documents(docs).columns == docs.columns
    assert source_mix.mixed_documents(docs.limit(0)).count() == 0


def test_toxic_words_are_learnt_from_positives_alone(spark):
    draw = random.Random(7)
    bad = [words(draw, 60) + " vilify " + words(draw, 20) for _ in range(60)]
    clean = [words(draw, 80) for _ in range(400)]
    docs = spark.createDataFrame([*enumerate([*bad, *clean])], "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, 1) for k in range(40)] + [(k, 0) for k in range(100, 350)], "doc_id bigint, toxic int")
    model = toxicity.fit_on(docs, labels)
    assert min(map(model.score, bad[40:])) > 0.5 > max(map(model.score, [*clean, None, ""]))
    for rows, known in ((docs, labels.filter("toxic = 0")), (docs.limit(0), labels), (docs, labels.limit(0))):
        assert toxicity.fit_on(rows, known).score("x") == 0


def test_copies_are_thinned_like_other_training_texts(spark, monkeypatch):
    draw = random.Random(11)
    texts = [None if k % 3 == 0 else words(draw, 20) + " vilify" * (k % 3 == 1) for k in range(3000)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 1).cast("int").alias("toxic"))
    drawn, fit_sets = [], toxicity.fit_sets
    monkeypatch.setattr(toxicity, "fit_sets", lambda *sides: drawn.extend(map(len, sides[:2])) or fit_sets(*sides))
    model = toxicity.fit_on(docs, labels, toxicity.Training(max_examples=300))
    assert drawn[0] == 300 and 200 < drawn[1] < 400 and model.score("vilify") > model.score("")


def test_language_model_counts_its_training_tokens(docs):
    scores = language_model.score_texts(docs, "doc_id", "text", F.col("doc_id") % 5 == 2).collect()
    assert len(scores) == docs.count()
    total = sum(len((t or "").split()) + 1 for k, t in enumerate(corpus()) if k % 5 != 2)
    assert {r["train_tokens"] for r in scores} == {total}
    assert all(r["n_tokens"] == len((corpus()[r["doc_id"]] or "").split()) + 1 for r in scores)


def test_every_previous_word_is_a_context_of_its_own(spark):
    # 600 rare words, each always followed by the same one of 600 others
    draw = random.Random(8)
    texts = [" ".join(f"a{k} b{k}" for k in draw.sample(range(600), 100)) for _ in range(60)]
    swapped = " ".join(f"a{k} b{k + 1}" for k in range(100))
    rows = spark.createDataFrame([*enumerate([*texts, " ".join(f"a{k} b{k}" for k in range(100)), swapped])], "doc_id bigint, text string")
    scores = {r["doc_id"]: r["score"] for r in language_model.score_texts(rows, "doc_id", "text", F.col("doc_id") >= 60).collect()}
    assert scores[60] - scores[61] > 200  # two digits for each of the hundred pairs


def test_language_model_scores_do_not_depend_on_how_rows_are_dealt(docs):
    few, many = (
        {r["doc_id"]: r["score"] for r in language_model.score_texts(docs.repartition(n), "doc_id", "text", F.col("doc_id") % 5 == 2).collect()}
        for n in (1, 7)
    )
    assert few == pytest.approx(many, rel=1e-9)


def test_seen_and_unseen_words_share_a_probability_of_one(spark):
    pairs = spark.createDataFrame([(-1, 1, 3), (1, 2, 2), (1, -1, 1), (2, -1, 2)], "context bigint, word bigint, n bigint")
    own, words, houses = language_model.train(pairs)
    found, taken = words.collect(), {r["context"]: r["own"] for r in own.groupBy("context").agg(F.sum("own").alias("own")).collect()}
    for k, house in enumerate(houses):
        assert sum(r[f"root_{k}"] for r in found) + house.root_probability(0.0, 0.0) == pytest.approx(1)
    for r in found:
        left = sum(r[f"fallback_{k}"] for k in range(len(houses))) / len(houses)
        assert taken[r["word"]] / (houses[0].strength + r["n_after"]) + left == pytest.approx(1)


def test_language_model_beats_add_one_counts_on_held_out_text(spark, sf001):
    held = language_model.document_scores(spark, sf001).filter("held_out")
    score, base = held.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base * 0.98  # both are negative


def test_memory_of_a_codec_stays_small_with_ever_new_words():
    letters = TextCodec(Vocabulary({bytes([k]): k for k in range(256)}))
    tracemalloc.start()
    for start in range(0, 300_000, 1000):  # numbers stand for words that occur once
        letters.encode(" ".join(map(str, range(start, start + 1000))))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 30e6


def test_codec_needs_the_folder_it_is_told(docs):
    ids = tokens.encode_documents(docs, tokens.rank_file(os.environ["TOKENIZER_DIR"]))
    assert "text" not in ids.columns and ids.filter("doc_id = 41").first()["ids"] == []


def test_names_of_what_an_article_is_about_or_allows_lose_nothing():
    long = "The share of the market grew by a tenth last year, as sellers of all sizes said, and it may well grow on. " * 2
    assert html_blocks.main_text(f"<div class='post comments-open tag-cookies'><p>{long}</p></div>") == long.strip()
    page = f"<article><p>First words.</p><div class='market-share'><p>{long}</p></div><div class='share-buttons'>Tell others</div></article>"
    assert html_blocks.main_text(page) == f"First words. {long.strip()}"


def test_text_decides_about_blocks_without_names_beside_a_marked_article():
    long = "Words of the article that go on for a while, as articles do, and then some more of them for good measure. " * 3
    page = f"<nav><a href='/'>Home</a></nav><h1>The title</h1><div>Only today: all for less</div><article><p>{long}</p></article>"
    assert html_blocks.main_text(page) == f"The title {long.strip()}"
    assert html_blocks.main_text(f"<article><p>A teaser.</p></article><div><p>{long}</p></div>").endswith(long.strip())


def test_lines_read_together_are_as_read_one_by_one():
    texts = ["", " \n\n a b  a\tc\n", "x" * 200 + " y " + "x" * 201, "\n", "É é\x0bz q", "abcdefgh abcdefghi\nabcdefgh", "B a"]
    ranks = LineRanks(np.arange(BUCKETS))
    of_text, numbers, found, _, digests, *_ = ranks.lines(texts)
    expected = [(k, n, len(set(line.lower().split()))) for k, text in enumerate(texts) for n, line in enumerate(text.split("\n")) if line.split()]
    assert list(zip(of_text.tolist(), numbers.tolist(), found.tolist())) == expected
    assert digests.tolist() == [digest for text in texts for digest in ranks.lines([text])[4].tolist()]
    assert len(set(digests.tolist())) == len(digests)
