"""Corpus operators on odd and random made-up texts, all columns compared with plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from shopflow.llm.mixing import leaf_budgets
from shopflow.llm.private_data import find_private_data
from shopflow.llm.quality_cascade import quality_verdicts
from shopflow.llm.queries import document_quality_scores

WORDS = "river stone lamp orchard winter paper signal marble violin harbor copper meadow".split()


def scraps(seed: int, pieces: list[str], n: int, longest: int = 40) -> list[tuple]:
    rng = random.Random(seed)
    texts = ["".join(rng.choices(pieces, k=rng.randrange(longest))) for _ in range(n)]
    return [*enumerate(texts), (n, None), (n + 1, ""), (None, texts[0]), (0, texts[0])]


def test_strict_spans(spark):
    # Scraps that make up mail and network addresses, card and telephone numbers, right and wrong.
    pieces = ["a", "x.y", "@", "@b.org", "1", "10.0.0.1", "256", ".", "+1 ", "+", "555", "-", " ", "(", ")", "4111 1111 1111 1111", "4111-1111", "0", "é", "\U0001f600", "\n", "_", "%"]
    luhn = lambda digits: sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(d := re.sub("[^0-9]", "", v)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(re.sub("[^0-9]", "", v)) <= 15),
    }
    rows, expected = scraps(1, pieces, 1500), Counter()
    for doc, text in rows:
        found = [(m.start(), order, m.end(), kind) for order, (kind, (pattern, fine)) in enumerate(kinds.items()) for m in re.finditer(pattern, text or "") if fine(m[0])]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
        counts = Counter(kind for *_, kind in found)
        expected[(doc, *[counts[kind] for kind in kinds], hashlib.sha256(listed.encode()).hexdigest())] += 1
    got = find_private_data(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert Counter(tuple(r)[:6] for r in got) == expected


def test_loose_spans_of_formats_not_learned(spark):
    """Spans planted in prose: formats that the examples for the trees don't hold, and numbers that identify nobody."""
    rng = random.Random(5)
    fill = lambda form: re.sub("[#xw]", lambda m: rng.choice({"#": "0123456789", "x": "0123456789abcdef", "w": "etaoinshrdlu"}[m[0]]), form)
    personal = ["phone: ### ### ####", "call (###)###-####", "card #### ######  #####", "key = " + "x" * 56, "token: " + "w#x#" * 9, "mail wwww.wwww(at)wwwww.wwww"]
    harmless = ["in 19##", "on ##.##.20##", "page ### of ###", "about ##,### people", "at ##:##:##", "room ###", "measured #.### and #.###", "v#.##.#"]
    texts, planted = [], []
    for i in range(600):
        form = rng.choice(personal if i % 2 else harmless)
        head, span = " ".join(rng.choices(WORDS, k=20)), fill(form)
        texts.append((i, f"{head} {span} {' '.join(rng.choices(WORDS, k=20))}"))
        planted.append((len(head) + 1, len(head) + 1 + len(span)))
    found = {r.doc_id: [tuple(map(int, s.split(":")[1:])) for s in r.spans.split(",") if s] for r in find_private_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    touches = lambda i: any(start < planted[i][1] and planted[i][0] < end for start, end in found[i])
    right, wrong = sum(touches(i) for i in range(1, 600, 2)), sum(touches(i) for i in range(0, 600, 2))
    print(f"planted personal spans found: {right} of 300; harmless ones taken for personal: {wrong} of 300")
    assert right >= 240 and wrong <= 30


def test_cascade_measures(spark):
    pieces = ["a", "b ", "c ", "a b c ", "\n", "\n\n", "#", "$ ", "|", "\t", "\r", "\x0b", " ", "é ", "x\n", "x\n", " "]
    rows, expected = scraps(2, pieces, 800, 120), Counter()
    for doc, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + j for i, window in enumerate(windows) if times[window] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected[(doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)] += 1
    got = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert Counter(tuple(r)[:7] for r in got) == expected
    assert not any(r.kept and r.base_failed for r in got)


def test_held_out_labels_are_never_learned(spark, tmp_path):
    """Held-out documents carry the opposite labels here, so a score that used them would be wrong."""
    held_out = lambda doc: zlib.crc32(str(doc).encode()) % 5 == 0
    rng, rows = random.Random(6), []
    for doc in range(300):
        good = doc % 2 == 1
        rows.append((doc, " ".join(rng.choices(WORDS, k=80)) if good else "### $$$ BUY!! " * 30, int(good != held_out(doc))))
    rows += [(300, "", 1), (301, None, 0)]
    made = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    made.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    made.select("doc_id", "quality").write.parquet(str(tmp_path / "labels.parquet"))
    got = {r.doc_id: r for r in document_quality_scores(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for doc, r in got.items():
        assert r.held_out == held_out(doc) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
        assert doc >= 300 or r.predicted == doc % 2


def test_budgets_match_a_step_by_step_division(spark):
    rng = random.Random(7)
    leaves = {(rng.choice("ab"), rng.choice("xyz"), f"s{i}"): rng.randrange(1, 1000) for i in range(40)}
    weigh = [lambda path: 2.0 if path[0] == "a" else 1.0, lambda path: 3.0 if path[1] == "x" else 1.0, lambda path: 1.0]

    def divide(above: tuple, budget: float) -> dict:
        """Gives every child its weight's share; what one cannot use is shared among the others, until nothing is left over."""
        level = len(above)
        if level == 3:
            return {above: budget}
        supply = Counter()
        for path, n in leaves.items():
            if path[:level] == above:
                supply[path[: level + 1]] += n
        given, open_ = {}, set(supply)
        while open_:
            total = sum(weigh[level](child) for child in open_)
            short = {child for child in open_ if supply[child] < budget * weigh[level](child) / total}
            for child in short or open_:
                given[child] = supply[child] if short else budget * weigh[level](child) / total
            budget -= sum(given[child] for child in short)
            open_ -= short or open_
        return {leaf: n for child, part in given.items() for leaf, n in divide(child, part).items()}

    table = spark.createDataFrame([(list(path), n) for path, n in leaves.items()], "path array<string>, supply long")
    for share in (0.1, 0.5, 0.9):
        got = leaf_budgets(table, ["if(path[0] = 'a', 2, 1)", "if(path[1] = 'x', 3, 1)", "1"], share).select("path", F.round("budget", 6)).collect()
        assert {tuple(path): n for path, n in got} == {leaf: round(n, 6) for leaf, n in divide((), share * sum(leaves.values())).items()}
