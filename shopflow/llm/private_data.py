"""Finds personal data in texts: strict patterns first, then boosted trees over looser candidates.

Spans that match a strict pattern and its check always count.  Looser generators propose further,
overlapping spans: long numbers, keys and disguised addresses.  Boosted trees judge each by its
format and the words before it; a threshold per kind, set on held-out examples, selects them.
Everything is column expressions, and a document's spans stay in its own row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import stored
from shopflow.llm.trees import prediction, root_nodes

#: Strict patterns by kind, in output order.  Possessive repeats and the start conditions keep the
#: search linear on long runs without changing any match.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: One card, telephone or social security number, wherever it stands in a longer run of numbers.
_GAP = r"[\x20.-]{0,2}"
_ONE = (
    rf"(?:[0-9]{{4}}(?:{_GAP}[0-9]{{4}}){{3}}|[0-9]{{4}}{_GAP}[0-9]{{6}}{_GAP}[0-9]{{5}}"
    rf"|\(?[0-9]{{3}}\)?{_GAP}[0-9]{{3}}{_GAP}[0-9]{{4}}|[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})(?![A-Za-z0-9])"
)
ONE_NUMBER = rf"(?<![A-Za-z0-9]){_ONE}"
#: Numbers are whole runs of digits and separators that are not just one of the above.  A run is tried
#: from its first number only, since it ends at the same place from every other.
LOOSE = {
    "number": r"(?<![A-Za-z0-9])(?=\(?[0-9])(?<!(?<![A-Za-z0-9])[0-9]{1,19}[\x20().-]{1,2})"
    rf"(?!{_ONE}(?![\x20().-]{{1,2}}[0-9]))\(?[0-9](?:[\x20().-]{{0,2}}[0-9]){{6,}}+(?![A-Za-z0-9])",
    "secret": r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{20,}+(?![A-Za-z0-9_])",
    "contact": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+(?: ?@ ?| ?[(\[]at[)\]] ?)[A-Za-z0-9-]{1,64}+(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]{1,64}+)*+",
}
KINDS = [*STRICT, *LOOSE]
#: How much of the text between a match and the one before it of its kind is kept as context.
BEFORE = 24
SPAN = "struct<start:int,kind:int,end:int,value:string,before:string>"
STRETCH = 200
#: Stands for every character of a strict span while loose ones are searched for; it has no meaning in any text.
BLANK = "\ue000"
PERSONAL = r"(?i)(tel|phone|call|fax|mobile|card|visa|account|iban|ssn|security|token|key|secret|password|mail|contact)\W*(\w{0,6}\W*)?$"
IMPERSONAL = r"(?i)(order|item|page|year|version|isbn|chapter|total|about|from|in|no|file|id)\W*$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 1, d.cast("int") * 2).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda part: part.cast("double") <= 255),
    "card": lambda v: F.when(F.length(_digits(v)).between(14, 19), luhn(_digits(v))).otherwise(False),
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}


def spans_of(text: Column, kind: str, pattern: str) -> Column:
    """Every match of a pattern as an array of ``SPAN``, in code points, end exclusive.

    What lies between the matches gives their places.  Spans are gathered in stretches first, since
    appending to an array copies it: texts with very many matches stay cheap.
    """
    order = KINDS.index(kind)
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(
        F.slice(between, 1, F.size(found)), found,
        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"), F.right(gap, F.lit(BEFORE)).alias("before")),
    )
    last = lambda items: F.get(items, F.size(items) - 1)

    def stretch(part: Column, at: Column) -> Column:
        def add(spans: Column, pair: Column) -> Column:
            start = F.coalesce(last(spans)["end"], at) + pair["gap"]
            end = start + F.length(pair["value"])
            span = F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end"), pair["value"].alias("value"), pair["before"].alias("before"))
            return F.concat(spans, F.array(span))

        return F.aggregate(part, F.expr(f"cast(array() as array<{SPAN}>)"), add)

    def gather(matches: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(matches), F.lit(1)), F.lit(STRETCH))
        part = lambda done, i: stretch(F.slice(matches, i, STRETCH), F.coalesce(last(last(done))["end"], F.lit(0)))
        return F.aggregate(starts, F.expr(f"cast(array() as array<array<{SPAN}>>)"), lambda done, i: F.concat(done, F.array(part(done, i))))

    # As a lambda's argument the matches are searched once, not once per stretch.
    return F.flatten(F.flatten(F.transform(F.array(pairs), gather)))


def _measures(span: Column) -> Column:
    """The features of a loose candidate: its format and its context."""
    value, digits, before = span["value"], _digits(span["value"]), span["before"]
    groups = F.filter(F.split(value, "[^0-9]+"), lambda g: g != "")
    measures = [
        span["kind"], F.length(value), F.length(digits), F.size(groups), F.coalesce(F.length(F.get(groups, F.lit(0))), F.lit(0)),
        F.coalesce(F.length(F.element_at(F.when(F.size(groups) > 0, groups), -1)), F.lit(0)), F.length(F.regexp_replace(value, "[^A-Za-z]", "")),
        F.length(F.regexp_replace(value, "[^g-zG-Z]", "")), F.length(F.regexp_replace(value, "[^.]", "")), F.length(F.regexp_replace(value, "[^-]", "")),
        value.startswith("("), value.rlike("^(19|20)[0-9]{2}(?![0-9])"), value.contains("("), before.rlike(PERSONAL), before.rlike(IMPERSONAL),
    ]
    return F.array(*[m.cast("double") for m in measures])


#: Formats of made-up examples: # a digit, x a hexadecimal digit, w a letter; then whether it is personal and words before it.
EXAMPLES = [
    ("################", True, ["", "card", "the", "to"]), ("#### #### #### ####", True, ["", "visa", "with"]), ("####-####-####-####", True, ["", "card", "of"]),
    ("(###) ###-####", True, ["", "call", "at", "the"]), ("###-###-####", True, ["", "phone", "and"]), ("###.###.####", True, ["", "tel", "or"]),
    ("###-##-####", True, ["", "ssn", "is"]), ("xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx", True, ['token = "', "key: ", "the"]),
    ("xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx", True, ['secret = "', "a", ""]), ("w#ww#wwwwxx#ww#wxww#ww#xw", True, ["api_key=", "token ", "with"]),
    ("wwww (at) wwwww (dot) www", True, ["", "mail", "to"]), ("wwww.www [at] wwwwww.www", True, ["", "contact", "the"]), ("www @ wwwww.www", True, ["", "write to"]),
    ("19##-20##", False, ["", "from", "the"]), ("#### #### ####", False, ["years", "numbers", "of"]), ("##-##-20##", False, ["", "on", "in"]), ("20##-0#-0#", False, ["", "on", "year"]),
    ("########", False, ["", "order", "item", "about"]), ("#######", False, ["", "total", "the"]), ("# ### ###", False, ["", "about", "total"]), ("#.##.#.##.##", False, ["version", "", "chapter"]),
    ("978-#-##-######-#", False, ["isbn", "", "book"]), ("wwwwwwwwwwwwwwwwwwwwwwwwww", False, ["", "the", "a"]), ("wwwwww_wwwwwwwww_wwwwwwww_#", False, ["file", "", "function"]),
    ("### ## #### # ### ## #### ### # ## #### ### ##", False, ["", "of", "values"]), ("## ## ## ## ## ## ## ## ## ## ## ## ## ## ## ## ## ##", False, ["", "the", "row"]),
    ("x" * 128, True, ['token = "', "key: ", "the"]), ("x" * 480, True, ['secret = "', "key ", ""]), ("w" * 240, False, ["", "the", "a"]),
    ("wwwww_wwwwww_wwwwwwww_20##", False, ["", "in", "file"]), ("www @ wwww", False, ["", "look", "see"]), ("w@w", False, ["", "the"]),
]


def _made_up(spark: SparkSession, rows: int) -> DataFrame:
    """Example texts with one candidate each, filled in from their formats by a seeded hash."""
    kinds = F.array(*[F.struct(F.lit(f).alias("format"), F.lit(p).alias("personal"), F.array(*map(F.lit, words)).alias("words")) for f, p, words in EXAMPLES])
    pick = lambda *parts, of: F.pmod(F.xxhash64(F.col("id"), *parts), of).cast("int")

    def letter(c: Column, i: Column) -> Column:
        from_ = lambda letters: F.substring(F.lit(letters), pick(i, of=F.lit(len(letters))) + 1, F.lit(1))
        return F.when(c == "#", from_("0123456789")).when(c == "x", from_("0123456789abcdef")).when(c == "w", from_("etaoinshrdlucmfwypvbgk")).otherwise(c)

    examples = spark.range(0, rows, 1, 4).withColumn("kind", F.get(kinds, pick(F.lit("format"), of=F.lit(len(EXAMPLES)))))
    value = F.array_join(F.transform(F.split("kind.format", ""), letter), "")
    word = F.get("kind.words", pick(F.lit("word"), of=F.size("kind.words")))
    return examples.select("id", F.concat(F.lit("and so on "), word, F.when(word.rlike("[a-z]$"), " ").otherwise(""), value, F.lit(" and")).alias("text"), F.col("kind.personal").cast("double").alias("label"))


def _loose_spans(text: Column) -> Column:
    return F.concat(spans_of(text, "number", ONE_NUMBER), *[spans_of(text, kind, pattern) for kind, pattern in LOOSE.items()])


def fit_judge(spark: SparkSession, rows: int = 6000, precision: float = 0.98) -> Callable[[Column], Column]:
    """Learns to tell personal spans; returns a condition over a candidate's features.

    Fits boosted trees on two thirds of ``rows`` made-up examples.  On the others it sets, for each
    loose kind, the lowest score from which at least ``precision`` of the examples are personal.
    """
    examples = _made_up(spark, rows).withColumn("span", F.explode(_loose_spans(F.col("text"))))
    examples = stored(examples.select("id", "label", F.col("span.kind").alias("kind"), _measures(F.col("span")).alias("measures")), "span-examples")
    data = examples.coalesce(2).withColumn("features", array_to_vector("measures")).cache()
    model = GBTClassifier(maxIter=12, maxDepth=4, seed=3).fit(data.where("id % 3 > 0"))
    trees = list(zip(root_nodes(model), model.treeWeights))

    def margin(measures: Column) -> Column:
        features = [F.get(measures, F.lit(i)) for i in range(15)]
        return sum((prediction(root, features) * float(weight) for root, weight in trees), F.lit(0.0))

    held_out = data.where("id % 3 = 0").select("kind", "label", margin(F.col("measures")).alias("margin")).collect()
    data.unpersist()
    thresholds = {}
    for kind in map(KINDS.index, LOOSE):
        ranked = sorted(((r.margin, r.label) for r in held_out if r.kind == kind), reverse=True)
        right = 0.0
        for n, (score, label) in enumerate(ranked, 1):
            right += label
            if right / n >= precision and (n == len(ranked) or ranked[n][0] < score):
                thresholds[kind] = score

    def personal(measures: Column) -> Column:
        least = F.lit(float("inf"))
        for kind, threshold in thresholds.items():
            least = F.when(F.get(measures, F.lit(0)) == kind, threshold - 1e-9).otherwise(least)
        return margin(measures) >= least

    return personal


def rewritten(text: Column, spans: Column, write: Callable[[Column, Column], Column]) -> Column:
    """The text with its spans (ordered by start) replaced by ``write(span, at)``; ``at`` is where the part before it ends.

    Spans are taken in stretches, each with its own part of the text, so a long text full of spans is
    neither searched nor copied once per span.
    """

    def stretch(part: Column, state: Column) -> Column:
        end = F.greatest(state["at"], F.array_max(F.transform(part, lambda span: span["end"])))
        piece = F.substring(text, state["at"] + 1, end - state["at"])

        def add(inner: Column, span: Column) -> Column:
            gap = F.when(span["start"] > inner["at"], F.substring(inner["piece"], inner["at"] - state["at"] + 1, span["start"] - inner["at"])).otherwise("")
            out = F.concat(inner["out"], gap, write(span, inner["at"]))
            return F.struct(F.greatest(inner["at"], span["end"]).alias("at"), inner["piece"].alias("piece"), out.alias("out"))

        begin = F.struct(state["at"].alias("at"), piece.alias("piece"), F.lit("").alias("out"))
        done = lambda inner: F.struct(inner["at"].alias("at"), F.concat(state["out"], F.array(inner["out"])).alias("out"))
        return F.aggregate(part, begin, add, done)

    starts = F.sequence(F.lit(1), F.greatest(F.size(spans), F.lit(1)), F.lit(STRETCH))
    begin = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("out"))
    rest = lambda state: F.concat(F.array_join(state["out"], ""), F.substr(text, state["at"] + 1))
    changed = F.aggregate(starts, begin, lambda state, i: stretch(F.slice(spans, i, STRETCH), state), rest)
    return F.when(F.size(spans) > 0, changed).otherwise(text)


def with_private_spans(texts: DataFrame) -> DataFrame:
    """``texts`` with ``base`` and ``spans``: the strictly matched spans of ``text``, and all spans, ordered by start and kind.

    Each is a ``SPAN``.  Loose spans are searched for where no strict one is.
    """
    text, personal = F.coalesce("text", F.lit("")), fit_judge(texts.sparkSession)
    none = F.expr(f"cast(array() as array<{SPAN}>)")
    needs = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9][\\x20-]?[0-9]", "phone": "\\+[0-9]"}

    def strict(kind: str) -> Column:
        passed = F.filter(spans_of(text, kind, STRICT[kind]), lambda s: CHECKS[kind](s["value"]))
        return F.when(text.rlike(needs[kind]), passed).otherwise(none)

    rows = texts.withColumn("base", F.array_sort(F.concat(*map(strict, STRICT))))
    blank = lambda span, at: F.repeat(F.lit(BLANK), F.greatest(span["end"] - F.greatest(span["start"], at), F.lit(0)))
    rows = rows.withColumn("blanked", rewritten(text, F.col("base"), blank))
    rows = rows.withColumn("loose", F.when(F.col("blanked").rlike("[0-9@]|[(\\[]at[)\\]]"), _loose_spans(F.col("blanked"))).otherwise(none))
    rows = rows.withColumn("measured", F.transform("loose", lambda s: F.struct(s.alias("span"), _measures(s).alias("measures"))))
    chosen = F.transform(F.filter("measured", lambda m: personal(m["measures"])), lambda m: m["span"])
    return rows.withColumn("spans", F.array_sort(F.concat("base", chosen))).drop("blanked", "loose", "measured")


def _written(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: counts of strictly matched spans by kind, the digest of their list, and all spans as text.

    Spans are written ``kind:start:end``, joined by commas.  A null text has none; null and repeated
    ids are carried along; other columns are ignored.
    """
    rows = with_private_spans(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(STRICT)]
    return rows.select(F.col("id").alias(id_col), *counts, F.sha2(_written("base"), 256).alias("base_sha256"), _written("spans").alias("spans"))


def redact_private_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets; a null text stays null."""
    # A row travels as one value, so no column of it can clash with those made here.
    rows = with_private_spans(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")))
    names = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])
    label = lambda span, at: F.when(span["start"] >= at, F.get(names, span["kind"])).otherwise("")
    redacted = rewritten(F.col("text"), F.col("spans"), label)
    return rows.select(*[redacted.alias(name) if name == text_col else F.col("row")[name].alias(name) for name in docs.columns])
