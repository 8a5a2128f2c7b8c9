"""Every stage of the corpus pipeline, and all in a row, on made-up documents with nulls, repeats and clashing columns."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from shopflow.llm.mixing import mix_documents

CLASHING = ["_chosen", "_statistics", "_spans", "_base", "_loose", "_measured", "base", "spans", "row", "id"]
WORDS = "river stone lamp orchard winter paper signal marble violin harbor copper meadow".split()


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", ",", "s"]) for _ in range(n)) + "."


def made_up() -> list[tuple]:
    """Good texts, junk (made up for the test), a copy, a repeated row, empty and null texts and rows without an id."""
    rows = [(i, prose(i), "en" if i % 3 else "de", f"web{i % 4}") for i in range(100)]
    rows += [(100 + i, "### $$$ BUY!! " * 30, "en", "web1") for i in range(100)]
    rows += [(200, prose(1), "en", "web1"), rows[2], (201, "", "en", None), (202, None, None, "web2"), (None, prose(900), "en", "web0"), (None, None, "en", "web0")]
    rows += [(203, prose(901) + " Write to jo@host.example.org now.", "en", "web0")]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(i, int(i < 100), 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame(made_up(), "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


@pytest.fixture
def docs(spark, folder):
    """The documents with further columns whose names the stages may use inside."""
    rows = spark.read.parquet(f"{folder}/documents.parquet")
    for name in CLASHING:
        rows = rows.selectExpr("*", f"concat('{name}', doc_id) AS `{name}`")
    return rows


def kept(result) -> Counter:
    """How often each row of the input is left, by id and length; further columns must be as they were."""
    rows = result.collect()
    for r in rows:
        assert all(r[name] == (None if r.doc_id is None else f"{name}{r.doc_id}") for name in CLASHING)
    return Counter((r.doc_id, r.n_chars) for r in rows)


def test_quality_stage_drops_junk(spark, docs, folder):
    got = kept(pipeline.keep_good(spark, docs, folder))
    assert all(got[(r[0], r[4])] == (2 if r == made_up()[2] else 1) for r in made_up() if r[1] and "$$$" not in r[1])
    assert not any(doc is not None and 100 <= doc < 200 for doc, _ in got)


def test_near_duplicate_stage_keeps_one_of_each(spark, docs, folder):
    got = kept(pipeline.keep_one_of_each(spark, docs, folder))
    assert got.total() == len(made_up()) - 99 - 1 - 1 and got[(200, len(prose(1)))] == 0 and got[(2, len(prose(2)))] == 1
    assert sum(n for (doc, _), n in got.items() if doc is None) == 2


def test_personal_data_stage_keeps_all_rows(spark, docs, folder):
    result = pipeline.redact(spark, docs, folder)
    assert result.columns == docs.columns and result.count() == len(made_up())
    texts = Counter((r.doc_id, r.text, r.n_chars) for r in result.collect())
    for doc, text, *_ in made_up():
        text = text and text.replace("jo@host.example.org", "[email]")
        assert (doc, text, None if text is None else len(text)) in texts


def test_mix_stage_keeps_whole_rows(spark, docs, folder):
    got = kept(pipeline.mix(spark, docs, folder))
    everything = kept(docs)
    assert 0 < got.total() < everything.total() and all(n == everything[row] for row, n in got.items())
    chosen = {r.doc_id for r in mix_documents(docs, pipeline.MIX_LEVELS, pipeline.MIX_WEIGHTS, share=pipeline.MIX_SHARE).collect()}
    assert {doc for doc, _ in got} == chosen


def test_packing_stage_places_every_row(spark, docs, folder):
    pieces = pipeline.pack(spark, docs, folder).where("start = 0").collect()
    assert Counter(r.doc_id for r in pieces) == Counter(r[0] for r in made_up())


def test_all_stages_in_a_row(spark, folder):
    packed = pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in packed}
    assert ids & set(range(100)) and not ids & set(range(100, 201))
    assert [name for name, _ in pipeline.STAGES] == ["quality classifier", "near-duplicates", "personal data", "source mix", "packing"]


def test_long_text_full_of_spans_is_redacted(spark):
    # Made-up addresses and numbers; about one megabyte.
    parts = [f"mail a{i}@b{i}.org or 555-123-{i % 10_000:04}, " for i in range(27_000)]
    text = spark.createDataFrame([(1, "".join(parts), 0)], "doc_id long, text string, n_chars long").repartition(1)
    got = pipeline.redact(spark, text, "").first()
    assert got.text == "mail [email] or [number], " * len(parts) and got.n_chars == len(got.text)
