"""The stages from documents to token ids, one after the other.

All texts are made up for the test.
"""

from __future__ import annotations

import random

import corpus_pipeline
from hourlake.llm.quality_rules import keep_good_documents

#: Names that the stages use themselves.
CLASHING = "id ids copy_id doc row counts host key text_ block epoch place draw slice line lines stay left class_id hub size word".split()


def test_all_stages_keep_columns_with_clashing_names(spark, tmp_path):
    draw = random.Random(4)
    words = [a + b for a in "ba ce di fo gu ha je ki".split() for b in "lan mer nos pit ras tul vex".split()]
    texts = ["\n".join(" ".join(draw.choice(words) for _ in range(12)) for _ in range(5)) for _ in range(40)]
    texts += [texts[0], texts[1] + " more", None, "", " \n"]
    rows = [(k, text, "en", None if k % 5 == 0 else "web", len(text or ""), *range(len(CLASHING))) for k, text in enumerate(texts)]
    names = ["doc_id bigint", "text string", "lang string", "source string", "n_chars bigint", *(f"`{name}` int" for name in CLASHING)]
    docs = spark.createDataFrame([*rows, rows[2]], ", ".join(names))
    assert keep_good_documents(docs).columns == docs.columns
    for folder, given in (("some", docs), ("none", docs.limit(0))):
        given.write.parquet(f"{tmp_path}/{folder}/documents.parquet")
        found = corpus_pipeline.run(spark, f"{tmp_path}/{folder}")
        assert found.columns == [c for c in docs.columns if c != "text"] + ["ids_"]
        assert {r["doc_id"] for r in found.collect()} == (set(range(40)) if folder == "some" else set())
