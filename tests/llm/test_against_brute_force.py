"""Text operators against plain Python over small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from hourlake.llm import fingerprints, license_scan, quality_rules, source_mix
from hourlake.llm.quality_counts import count_text

WORDS = [a + b for a in "ba ce di fo gu".split() for b in "lan mer nos pit".split()]


def words(draw: random.Random, n: int) -> str:
    return " ".join(draw.choice(WORDS) for _ in range(n))


def odd_texts() -> list[str | None]:
    draw = random.Random(21)
    marks = [" ", " ", "\n", "\n\n", "\t", "\r\n", " # ", "\x1c", " ", " é|漢 ", "$"]
    mixed = ["".join(draw.choice(["ab", "c", "ab c ab c ab"]) + draw.choice(marks) for _ in range(draw.randint(1, 60))) for _ in range(150)]
    return [None, "", " \n ", "one", "a b c d e", "a b c d e f a b c d e", "x " * 3000, *mixed]


def test_quality_counts_match_brute_force():
    for text in odd_texts():
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(found[k : k + 5]) for k in range(len(found) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        got = count_text(text)
        assert got.n_words == len(found) and got.word_chars == sum(map(len, found)), text
        assert got.n_symbols == len(re.findall(r"[#*$%&|<>]", text or "")), text
        assert got.n_dup_lines == len(lines) - len(set(lines)) and got.n_repeat_words == len(repeated), text


def test_a_document_is_judged_by_its_host(spark):
    draw = random.Random(22)
    clean = [" ".join(f"{word}{k}" for k, word in enumerate(words(draw, 40).split())) for _ in range(200)]
    marked = clean[0] + " #" * 8  # between the strict and the ordinary limit
    rows = [("good", text) for text in clean] + [("bad", text) for text in clean[:100]] + [("bad", "too short")] * 100
    rows += [("good", marked), ("bad", marked), ("bad", marked)]
    left = quality_rules.keep_good_documents(spark.createDataFrame(rows, "source string, text string"))
    assert Counter(r["source"] for r in left.collect()) == {"good": 201, "bad": 100}


def test_hosts_that_differ_by_chance_are_not_poor(spark):
    draw = random.Random(23)
    rows = [(f"host{k % 20}", draw.random() < 0.15) for k in range(6000)]
    assert not quality_rules.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).filter("poor").count()


def test_fingerprints_match_brute_force(spark):
    def retained(text: str | None) -> list[int]:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        hashes = set()
        for k in range(max(1, len(found) - 4) if found else 0):
            value = 42
            for word in found[k : k + 5]:
                value = xxhash.xxh64_intdigest(word.encode(), value)
            hashes.add(value - (1 << 64) if value >> 63 else value)
        low = sorted(h for h in hashes if h < -(1 << 63) + (1 << 64) // fingerprints.SCALE)
        return low or sorted(hashes)[:1]

    texts = odd_texts()
    rows = spark.createDataFrame([*enumerate(texts)], "k int, text string")
    got = {r["k"]: r["hashes"] for r in rows.select("k", fingerprints.fingerprint(F.col("text")).alias("hashes")).collect()}
    assert got == {k: retained(text) for k, text in enumerate(texts)}


def test_licence_matches_equal_brute_force(spark):
    draw = random.Random(24)
    wordings = {"long": words(draw, 60), "short": "free as in beer", "middle": words(draw, 12)}
    texts: list[str | None] = [None, "", "free as in speech"]
    for wording in wordings.values():
        for changed in (0, 1, 3, 6):
            inner = wording.split()
            for at in draw.sample(range(len(inner)), min(changed, len(inner))):
                inner[at] = "other"
            texts.append(f"{words(draw, draw.randint(0, 150))} {' '.join(inner)}, {words(draw, 50)}")

    def shingles(text: str, length: int) -> list[tuple]:
        found = re.findall(r"[^\W_]+", text.lower())
        return [tuple(found[k : k + length]) for k in range(max(1, len(found) - length + 1))] if found else []

    wanted = set()
    for k, text in enumerate(texts):
        for name, wording in wordings.items():
            length = min(5, len(wording.split()))
            asked, held = set(shingles(wording, length)), shingles(text or "", length)
            m = len(asked)
            if any(len(asked & set(held[start : start + 2 * m])) >= 0.8 * m for start in range(0, len(held), m)):
                wanted.add((k, name))
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")
    assert {(r["doc_id"], r["license"]) for r in license_scan.find_licenses(rows, wordings).collect()} == wanted
    assert len(wanted) >= 5


@pytest.mark.parametrize("repeats", [1.0, 2.0, 5.0])
def test_source_rates_match_brute_force(spark, repeats):
    sizes = {"large": 90_000, "middle": 9_000, "small": 1_000, None: 500}
    rows = spark.createDataFrame([*sizes.items()], "source string, tokens bigint")
    got = {r["source"]: r for r in source_mix.source_rates(rows, max_repeats=repeats).collect()}
    # The lowest exponent on a fine grid that repeats no source more often than allowed
    exponent = min(e / 10_000 for e in range(10_001) if (90_000 / 500) ** (1 - e / 10_000) <= repeats * (1 + 1e-9))
    norm = sum((size / 100_500) ** exponent for size in sizes.values())
    for source, size in sizes.items():
        assert got[source]["weight"] == pytest.approx((size / 100_500) ** exponent / norm, rel=2e-3)
        assert got[source]["rate"] == pytest.approx((90_000 / size) ** (1 - exponent), rel=2e-3)


def test_mixed_blocks_hold_each_source_by_its_weight(spark):
    draw = random.Random(25)
    rows = [(k, "large" if k % 10 else "small", words(draw, draw.randint(5, 30))) for k in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    mixed = source_mix.mix_sources(docs, block_tokens=20_000).groupBy("block", "doc.source").agg(F.sum("tokens").alias("tokens")).collect()
    blocks: dict[int, dict] = {}
    for r in mixed:
        blocks.setdefault(r["block"], {})[r["source"]] = r["tokens"]
    share = sum(b["small"] for b in blocks.values()) / sum(sum(b.values()) for b in blocks.values())
    assert len(blocks) >= 5 and share == pytest.approx(2 / 11, abs=0.02)
    for held in blocks.values():
        assert held["small"] / sum(held.values()) == pytest.approx(share, abs=0.02)
