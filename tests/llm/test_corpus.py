"""Corpus operators on small made-up rows, compared with plain Python; odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import keep_one_of_each
from shopflow.llm.common import block_pairs
from shopflow.llm.components import components
from shopflow.llm.encoders import load_encoder, tokenizer_path
from shopflow.llm.mixing import leaf_budgets, mix_documents
from shopflow.llm.near_duplicates import band_keys, band_rows, near_duplicates
from shopflow.llm.packing import BITS, hilbert_keys, pack_documents
from shopflow.llm.private_data import find_private_data, redact_private_data
from shopflow.llm.quality_cascade import quality_verdicts
from shopflow.llm.quality_model import fit_quality, with_statistics
from shopflow.llm.token_counts import token_counts
from shopflow.llm.vector_duplicates import vector_duplicates
from shopflow.llm.web_archive import read_archives, read_record, write_archives
from shopflow.llm.web_text import extract_main_text, main_text

WORDS = "river stone lamp orchard winter paper signal marble violin harbor copper meadow".split()


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n)]


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: copies, near copies, nulls, empty and very long texts."""
    base = prose(1, 200)
    near = [*base[:100], "changed", *base[101:]]
    far = [w if i % 20 else "other" for i, w in enumerate(base)]
    texts = [base, base, near, far, prose(2, 30_000), ["Only", "three", "words"], ["only", "THREE", "words"]]
    rows = [(i + 1, " ".join(t)) for i, t in enumerate(texts)]
    return [*rows, (20, ""), (21, None), (22, " \n\t "), (None, " ".join(base)), (23, "é" * 50 + " <|endoftext|> a@b.org"), (1, " ".join(base))]


@pytest.fixture
def docs(spark):
    """The odd texts with further columns whose names the operators use inside."""
    rows = [(i, t, "x", 1, 2.0) for i, t in odd_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, id int, label double").repartition(3)


def test_near_duplicates_match_brute_force(docs):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [(i, shingles(t)) for i, t in odd_texts()]
    root = {i: i for i, _ in sets}
    for _ in sets:
        for a, x in sets:
            for b, y in sets:
                if None not in (a, b) and x and 100 * len(x & y) >= 85 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    got = Counter(tuple(r) for r in near_duplicates(docs).collect())
    assert got == Counter((i, len(x), root[i], i is None or root[i] == i) for i, x in sets)


def test_large_near_copy_group_is_found_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("shopflow.llm.near_duplicates.BLOCK_DOCS", 7)
    base = prose(3, 120)
    rows = [(i, " ".join(base[: i * 4] + ["x"] + base[i * 4 + 1 :])) for i in range(30)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_pipeline_keeps_one_of_two_documents_that_differ_in_one_word_of_fifty(spark):
    words = [f"{w}{i}" for i, w in enumerate(prose(6, 50))]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:25], "changed", *words[26:]])), (3, " ".join(prose(7, 50)))]
    kept = keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_bands_miss_hardly_any_pair(percent):
    rows = band_rows(percent)
    assert (1 - (percent / 100) ** rows) ** len(band_keys(np.zeros(150, np.uint32), rows)) <= 1e-5


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "x long, y long")
    got = {r.node: r.root for r in components(edges).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_encoder_equals_its_library():
    path = tokenizer_path("byte_bpe_50k.json")
    ours, library, rng = load_encoder(path), Tokenizer.from_file(path), random.Random(4)
    texts = ["", "a<|endoftext|> b", "I'll  go\r\n\t now", "x" * 5000, " " * 5000, "a" + "\n" * 1_500_000 + "b"]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0xD800)])) for _ in range(60)) for _ in range(300)]
    assert all(ours(t).tolist() == library.encode(t, add_special_tokens=False).ids for t in texts)


@pytest.mark.parametrize("most", [0, 1000])
def test_token_counts_use_the_cache(docs, tmp_path, monkeypatch, most):
    monkeypatch.setattr("shopflow.llm.token_counts.MOST_BROADCAST", most)
    path, cache = tokenizer_path("byte_bpe_50k.json"), str(tmp_path / "cache")
    library = Tokenizer.from_file(path)
    expected = Counter()
    for i, t in odd_texts():
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        expected[(i, len((t or "").encode()), n, n > 512)] += 1
    for _ in range(2):
        assert Counter(tuple(r) for r in token_counts(docs, path, cache).collect()) == expected
        assert docs.sparkSession.read.parquet(cache).count() == len({t or "" for _, t in odd_texts()})


def test_packing_places_every_token_once(docs):
    path = tokenizer_path("byte_bpe_50k.json")
    library, sequences, pieces = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in pack_documents(docs.where("doc_id > 1"), path, length=64).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for i, text in odd_texts():
        if i and i > 1:
            ids, at = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
            for p in sorted(pieces[i], key=lambda p: p.start):
                assert (p.start, p.ids_crc32, p.doc_tokens) == (at, zlib.crc32(ids[at : at + p.length]), len(ids))
                at += p.length
            assert at == len(ids)
    for parts in sequences.values():
        ends = [o + n for o, n in sorted(parts)]
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_hilbert_neighbours_touch():
    side, step = 8, 1 << (BITS - 3)
    grid = np.array([(x * step, y * step) for x in range(side) for y in range(side)])
    along = grid[np.argsort(hilbert_keys(grid))]
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == step).all()


def test_cascade_statistics(docs):
    for r in quality_verdicts(docs).collect():
        matching = [t or "" for i, t in odd_texts() if i == r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", matching[0])
        assert r.n_words == len(words) and r.word_chars == sum(map(len, words)) and r.base_failed == (len(words) < 50)
    made = docs.sparkSession.createDataFrame([(1, "a b c a b c d\n\nx\nx\n#x"), (2, " ".join(prose(5, 80)))], "doc_id long, text string")
    first, second = (tuple(r) for r in quality_verdicts(made).orderBy("doc_id").collect())
    assert first == (1, 10, 11, 1, 1, 6, True, False) and second[-2:] == (False, True)


def test_quality_model_separates_held_out_texts(spark):
    rows = [(i, " ".join(prose(i, 80)) if i % 2 else "### $$$ BUY!! " * 30, i % 2) for i in range(240)]
    made = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(made.select("doc_id", "text"), made.where("doc_id < 160"))
    scored = with_statistics(made).where("doc_id >= 160").select("quality", model.score().alias("score")).collect()
    assert all((r.score >= 0.5) == (r.quality == 1) for r in scored)
    nothing = fit_quality(made, made.limit(0).select("doc_id", "quality"))
    assert with_statistics(made.limit(1)).select(nothing.score()).first()[0] == 0.5


def test_private_data_spans_and_redaction(spark):
    # Made-up personal data; the card number is a well-known test number.
    text = "é mail jo.x@host.example.org, 10.0.0.999 or 10.0.0.1, card 4111 1111 1111 1111, +1 (555) 555-0100 end"
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "nothing here in 1999-2004"), (5, "7" * 3000 + "a" * 50_000)], "doc_id long, text string")
    found = {r.doc_id: r for r in find_private_data(rows).collect()}
    assert tuple(found[1])[1:5] == (1, 1, 1, 1)
    for kind, value in {"email": "jo.x@host.example.org", "ip": "10.0.0.1", "card": "4111 1111 1111 1111", "phone": "+1 (555) 555-0100"}.items():
        start = text.rindex(value)
        assert f"{kind}:{start}:{start + len(value)}" in found[1].spans.split(",")
    assert all(found[i].spans == "" for i in (2, 3, 4))
    redacted = {r.doc_id: r.text for r in redact_private_data(rows).collect()}
    assert redacted[1].startswith("é mail [email], ") and redacted[1].endswith("card [card], [phone] end") and redacted[2] is None


def test_private_data_in_long_lists_and_long_keys(spark):
    # Made-up telephone numbers, card numbers and key.
    phones = [f"555-123-40{i:02}" for i in range(10)]
    cards = [f"4000 1234 5678 90{i:02}" for i in range(10)]
    key = "".join(random.Random(8).choice("0123456789abcdef") for _ in range(600))
    texts = {1: "call " + " ".join(phones) + " today", 2: "cards " + " ".join(cards) + " end", 3: f'token = "{key}"', 4: "row " + " ".join(str(i) for i in range(10, 60)) + " end"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.spans.split(",") for r in find_private_data(rows).collect()}
    for i, values in {1: phones, 2: cards, 3: [key]}.items():
        places = {tuple(map(int, span.split(":")[1:])) for span in found[i] if span}
        assert {(texts[i].index(v), texts[i].index(v) + len(v)) for v in values} <= places
    assert found[4] == [""]
    redacted = {r.doc_id: r.text for r in redact_private_data(rows).collect()}
    assert not any(re.search("[0-9]", redacted[i]) for i in (1, 2, 3)) and redacted[4] == texts[4]


def test_budget_goes_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([(["a", "x"], 10), (["a", "y"], 1000), (["b", "z"], 1000), (["b", None], 1000)], "path array<string>, supply long")
    got = {tuple(r.path): round(r.budget, 6) for r in leaf_budgets(leaves, ["1", "1"], 600 / 3010).collect()}
    assert got == {("a", "x"): 10, ("a", "y"): 290, ("b", "z"): 150, ("b", None): 150}


def test_mix_takes_whole_epochs_then_a_prefix(spark):
    made = spark.createDataFrame([(i, "word" * 10, "en" if i < 300 else None) for i in range(330)], "doc_id long, text string, lang string")
    got = mix_documents(made, ["lang"], ["1"], share=0.4, epochs=2).collect()
    used = Counter((r.doc_id, r.epoch) for r in got)
    assert max(used.values()) == 1 and len(got) == 264
    assert sum(r.path == [None] for r in got) == 60  # the small leaf gives both of its epochs
    assert mix_documents(made.limit(0), ["lang"], ["1"], share=0.4).count() == 0


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "é" * 100
    rows = [(3, "http://a b/\n", page), (1, None, page), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "x\r\n\r\n" * 500_000), (None, "u", page), (4, "u", "short"), (3, "u", page)]
    index = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{tmp_path}/archives")
    found = Counter(tuple(r) for r in read_archives(index).collect())
    lowest, expected = {}, Counter()
    for i, _, html in rows:
        if i is not None:
            lowest[html] = min(i, lowest.get(html, i))
    for i, _, html in rows:
        payload = (html or "").encode()
        first = lowest.get(html) if i is not None and len(payload) >= 100 else None
        again = first is not None and first != i
        expected[(i, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first if again else None)] += 1
    assert found == expected
    headers = []
    for entry in index.collect():
        fields, _, payload = read_record(*entry[1:])
        headers.append(fields)
        assert fields["WARC-Type"] == "revisit" or payload.decode() in [h or "" for i, _, h in rows if i == entry.id]
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"]) and " " not in fields["WARC-Target-URI"]
    assert len({fields["WARC-Record-ID"] for fields in headers}) == len(rows)


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a>Home</a></nav><div class='ad'>Buy this, now.</div>"
        "<article><header><h1>A  &amp; B</h1></header><p>One <b>two</b>\n three<p>Four<div class=comments><p>First!</p></div></article><footer>&copy; x</footer></body>"
    )
    assert main_text(page) == "A & B\nOne two three\nFour"
    plain = "<body><div id=menu>a</div><div><p>" + "Long text, really. " * 20 + "</p><p>End.</p></div><div>x</div>"
    assert main_text(plain) == ("Long text, really. " * 20).strip() + "\nEnd."
    rows = spark.createDataFrame([(1, None, page), (2, "u", None), (3, "u", "<p"), (4, "u", "")], "page_id long, url string, html string")
    assert [r.n_chars for r in extract_main_text(rows).orderBy("page_id").collect()][:2] == [24, 0]


LONG = "Rivers carry sand, silt and stones to the sea, year after year. " * 8


def test_main_text_outside_of_teaser_articles():
    cards = "".join(f"<article><a href='/{i}'>Teaser number {i}</a></article>" for i in range(6))
    text = main_text(f"<body><div class='text'><h1>Rivers</h1><p>{LONG}</p><p>{LONG}</p></div><div>{cards}</div></body>")
    assert text == "\n".join(["Rivers", LONG.strip(), LONG.strip()])


def test_unmarked_clutter_inside_an_article_is_left_out():
    links = "".join(f"<li><a href='/{i}'>Another story {i}</a></li>" for i in range(5))
    assert main_text(f"<body><article><h1>Rivers</h1><p>{LONG}</p><div>Print</div><ul>{links}</ul></article></body>") == "Rivers\n" + LONG.strip()


@pytest.mark.parametrize("page", [
    "<body><div class='content has-sidebar'>{}</div></body>", "<body><article class='post social-science'>{}</article></body>",
    "<body><form action='/'><div>{}</div></form></body>", "<html><head><title>T</title><body><div>{}</div></body></html>", "<title>T</title><div>{}</div>",
])
def test_marked_wrappers_keep_the_text_they_hold(page):
    nav = "<nav><a href='/'>Home</a></nav><div class='share-buttons'>Share this</div>"
    assert main_text(page.format(f"{nav}<h1>Rivers</h1><p>{LONG}</p><p>End.</p>")) == f"Rivers\n{LONG.strip()}\nEnd."


def test_part_of_a_class_name_never_removes_text():
    marked = "<p class='no-ad'>Ordinary sentences, as such.</p><p class='lead share-quote'>More of them here.</p>"
    quote = "Sand is what rivers leave behind, and silt is what they carry on, said the miller. Stones, he added, stay where they are, unless a flood comes; then all of it moves."
    page = f"<body><article><h1>Rivers</h1><p>{LONG}</p>{marked}<div class='share-quote'>{quote}</div><div class='share-box'>Share this</div></article></body>"
    assert main_text(page).split("\n")[2:] == ["Ordinary sentences, as such.", "More of them here.", quote]


@pytest.mark.parametrize("tag", ["div", "b", "p", "li"])
def test_deeply_nested_pages_take_little_time(tag):
    began = time.process_time()
    assert main_text(f"<{tag}>" * 50_000 + "text, yes." + f"</{tag}>" * 50_000) == "text, yes."
    assert time.process_time() - began < 10


def test_short_parts_of_a_text_stay_with_it():
    parts = "<div><ul><li>Sand</li><li>Silt</li></ul></div><blockquote><p>So it goes</p></blockquote><section><h2>Note</h2><p>Short.</p></section>"
    text = main_text(f"<body><div id='page'><section><p>{LONG}</p><p>{LONG}</p></section>{parts}</div><div class='footer'>Contact</div></body>")
    assert text.split("\n")[2:] == ["Sand", "Silt", "So it goes", "Note", "Short."]


def test_vector_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((40, 16))
    vectors = np.concatenate([base, base[:20] + rng.standard_normal((20, 16)) * 0.12, base[:5], base[:5] * 3])
    rows = [(i, [float(x) for x in v], i % 20 % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [1.0, None], 1), (903, [float("nan")] * 16, 1), (904, rows[0][1], None), (905, [], 1), (906, [1.0, 2.0], 1)]
    got = {r.vec_id: r for r in vector_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    assert [got[i].n_links for i in range(len(rows))] == (linked.sum(axis=1) - 1).tolist()
    assert all(tuple(got[i]) == (i, 0, i, True) for i, _, _ in odd)
    assert got[60].component_id == 0 and not got[60].kept


def test_full_leaves_are_split_until_they_are_small(spark, monkeypatch):
    monkeypatch.setattr("shopflow.llm.vector_duplicates.SAMPLE_ROWS", 8)
    monkeypatch.setattr("shopflow.llm.vector_duplicates.FULL_LEAF", 60)
    rng = np.random.default_rng(9)
    base = rng.standard_normal((500, 16))
    vectors = np.concatenate([base, base[:200] + rng.standard_normal((200, 16)) * 0.1, base[:1] + rng.standard_normal((150, 16)) * 0.02])
    leaves = []
    monkeypatch.setattr("shopflow.llm.vector_duplicates.block_pairs", lambda placed, *args: leaves.append(placed) or block_pairs(placed, *args))
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in vector_duplicates(rows).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    assert sum(got.values()) >= 0.99 * exact.sum() and all(got[i] <= n for i, n in enumerate(exact))
    sizes = [r["count"] for r in leaves[0].groupBy("leaf").count().collect()]
    assert sorted(sizes)[len(sizes) // 2] <= 60 and len(sizes) > 20


def test_known_texts_are_not_moved(docs, tmp_path, capsys):
    path, cache = tokenizer_path("byte_bpe_50k.json"), str(tmp_path / "cache")
    first = Counter(tuple(r) for r in token_counts(docs, path, cache).collect())
    second = token_counts(docs, path, cache)
    second.explain()
    assert "text#" not in capsys.readouterr().out and Counter(tuple(r) for r in second.collect()) == first


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, page_id long, url string, html string, vec_id long, embedding array<float>, label int")
    path = tokenizer_path("byte_bpe_50k.json")
    results = [near_duplicates(empty), pack_documents(empty, path), quality_verdicts(empty), token_counts(empty, path, str(tmp_path / "c")), find_private_data(empty),
               extract_main_text(empty), vector_duplicates(empty), read_archives(write_archives(empty, f"file://{tmp_path}/a"))]
    assert all(r.count() == 0 for r in results)
