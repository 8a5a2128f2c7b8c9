"""Column expressions on small made-up rows, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopflow.functions import dates, money, nested, text
from shopflow.functions.gender import gender_label, parse_gender


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_slash_dates_accept_all_paddings(spark):
    df = one_col(spark, ["04/05/2020", "4/5/2020", "04/5/2020", "4/05/2020", "2/30/2020", "13/1/2020", "4/5/20", None])
    got = [r[0] for r in df.select(dates.parse_slash_date(F.col("s"))).collect()]
    d = dt.date(2020, 4, 5)
    assert got == [d, d, d, d, None, None, None, None]


def test_invoice_dates_are_strict(spark):
    df = one_col(spark, ["01-12-2010 8.26", "09-01-2011 17.05", "31-02-2010 9.15", "1-12-2010 8.26",
                         "01-12-20100 8.26", "01-12-2010 24.00", "2010-12-01 08:26", "", None])
    got = [r[0] for r in df.select(dates.parse_invoice_timestamp(F.col("s"))).collect()]
    assert got[:2] == [dt.datetime(2010, 12, 1, 8, 26), dt.datetime(2011, 1, 9, 17, 5)]
    assert got[2:] == [None] * 7


def test_iso_week_mixes_with_calendar_year(spark):
    df = one_col(spark, ["01-01-2010 10.00", "04-01-2010 10.00", "30-12-1997 10.00"])
    day = dates.parse_invoice_day(F.col("s"))
    got = df.select(F.year(day), dates.iso_week(day)).collect()
    assert [tuple(r) for r in got] == [(2010, 53), (2010, 1), (1997, 1)]


def test_people_parts_and_year_pivot(spark):
    rows = [("14", "3", "2011"), ("30", "9", "77"), ("2", "6", "9"), ("19", "10", "58"), ("1", "1", "20"),
            ("1", "1", "21"), ("30", "2", "1990"), ("1", "13", "1990"), (None, "1", "1990"), ("1", "1", "19x6"),
            ("1", "1", " 1984 "), ("01", "02", "N/A"), ("0", "1", "1990"), ("+5", "1", "1990")]
    df = spark.createDataFrame(rows, "d string, m string, y string")
    y = dates.expand_year(dates.integer_part(F.col("y")))
    out = df.select(dates.date_from_parts(y, dates.integer_part(F.col("m")), dates.integer_part(F.col("d"))))
    got = [r[0] for r in out.collect()]
    assert got == [dt.date(2011, 3, 14), dt.date(1977, 9, 30), dt.date(2009, 6, 2), dt.date(1958, 10, 19),
                   dt.date(2020, 1, 1), dt.date(1921, 1, 1), None, None, None, None, dt.date(1984, 1, 1), None,
                   None, dt.date(1990, 1, 5)]


def test_money_is_exact_in_cents(spark):
    df = spark.createDataFrame([(3, 1.005), (-2, 4.85), (7, 0.0), (1, 0.1), (2, 0.2)], "q bigint, p double")
    got = [r[0] for r in df.select(money.line_amount(F.col("q"), F.col("p"))).collect()]
    assert got == [3.03, -9.7, 0.0, 0.1, 0.4]
    total = df.agg(money.cents_to_amount(F.sum(money.line_cents(F.col("q"), F.col("p"))))).first()[0]
    assert total == -6.17


def test_gender_rules_in_order(spark):
    answers = ["Femme", " male ", "Mâle", "trans woman", "nb", "", None, "female", "F", "m", "M\n", "man",
               "Woman", "f\nm", "MALE"]
    expected = ["Female", "Male", "Male", "Female", "Unknown", "Unknown", "Unknown", "Female", "Female", "Male",
                "Unknown", "Male", "Female", "Unknown", "Male"]
    df = one_col(spark, answers)
    got = [r[0] for r in df.select(gender_label(F.col("s"))).collect()]
    assert got == expected
    assert [parse_gender(a) for a in answers] == expected


def test_text_examples(spark):
    df = one_col(spark, ["ab2c4ab3c10bb", "abcabcbb", "", None])
    got = df.select(text.strip_numerics(F.col("s")), text.distinct_chars(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [("abcabcbb", 8), ("abcabcbb", 3), ("", 0), (None, None)]


def test_strip_numerics_unicode(spark):
    df = one_col(spark, ["x٣Ⅻ²½三y7"])
    assert df.select(text.strip_numerics(F.col("s"))).first()[0] == "x三y"


def test_reverse_words_and_version(spark):
    df = one_col(spark, ["a  b\tc", "   ", "see version 3.9.7.8(2)-release2 and more", "version", "Version 2",
                         "x version\n1.2 version 9", None])
    got = df.select(text.reverse_words(F.col("s")), text.value_after(F.col("s"), "version")).collect()
    assert [tuple(r) for r in got] == [
        ("c b a", None), ("", None), ("more and 3.9.7.8(2)-release2 version see", "3.9.7.8"),
        ("version", None), ("2 Version", None), ("9 version 1.2 version x", "1.2"), (None, None),
    ]


def test_term_occurrences(spark):
    df = one_col(spark, ["versionversion x version", "no match", "Version", "éé version", None])
    got = df.select(text.term_count(F.col("s"), "version"), text.first_position(F.col("s"), "version", 0)).collect()
    assert [tuple(r) for r in got] == [(3, 0), (0, -1), (0, -1), (1, 3), (None, None)]


def test_case_forms(spark):
    df = one_col(spark, ["hello wORLD-foo 3rd o'neil ß", "..!-  keep - this?. ", None])
    got = df.select(F.upper("s"), text.title_case(F.col("s")), text.strip_chars(F.col("s"))).collect()
    assert got[0][0] == "HELLO WORLD-FOO 3RD O'NEIL SS"
    assert got[0][1] == "Hello World-Foo 3Rd O'Neil Ss"
    assert got[1][2] == "keep - this"
    assert tuple(got[2]) == (None, None, None)


def test_pattern_extraction(spark):
    df = one_col(spark, ["IP 190.343.678.121 and 1234567890123 Hello World x12", None])
    quad = df.select(text.extract_all(F.col("s"), text.TEXT_PATTERNS["quad"])).first()[0]
    digits = df.select(text.extract_all(F.col("s"), text.TEXT_PATTERNS["digits"])).first()[0]
    caps = df.select(text.extract_all(F.col("s"), text.TEXT_PATTERNS["capitalized"])).first()[0]
    assert quad == ["190.343.678.121"]
    assert digits == ["190", "343", "678", "121", "1234567890123", "12"]
    assert caps == ["Hello", "World"]


def test_attribute_lists(spark):
    rows = [
        ([("device", "ios"), ("Device", "x"), ("os", "a"), ("device", "android")],),
        ([],),
        (None,),
        ([("k", None), ("k", "")],),
    ]
    df = spark.createDataFrame(rows, "a array<struct<key:string,value:string>>")
    got = df.select(
        nested.entry_value(F.col("a"), "device"), nested.distinct_keys(F.col("a")), nested.last_entry_per_key(F.col("a"))
    ).collect()
    assert got[0][0] == "android" and got[0][1] == ["Device", "device", "os"]
    assert [tuple(e) for e in got[0][2]] == [("Device", "x"), ("os", "a"), ("device", "android")]
    assert got[1][0] is None and got[1][1] == [] and got[1][2] == []
    assert got[2][0] is None and got[2][1] is None
    assert [tuple(e) for e in got[3][2]] == [("k", "")]


def test_list_positions(spark):
    df = spark.createDataFrame([([5, 6, 5, 7],), ([1],), ([],), ([2, 3, 4, 2, 2],), (None,)], "s array<bigint>")
    got = df.select(nested.repeat_position(F.col("s")), nested.join_longs(F.slice("s", 1, 3))).collect()
    assert [tuple(r) for r in got] == [(3, "5,6,5"), (0, "1"), (0, ""), (4, "2,3,4"), (None, None)]


def test_list_rotation(spark):
    df = spark.createDataFrame([([5, 6, 5, None, 7],), ([1],), ([],), (None,)], "s array<bigint>")
    members = nested.first_seen_distinct(F.col("s"))
    got = df.select(members, nested.rotate_left(members, 1), F.reverse(nested.rotate_left(members, 1))).collect()
    assert [tuple(r) for r in got] == [
        ([5, 6, 7], [6, 7, 5], [5, 7, 6]), ([1], [1], [1]), ([], [], []), (None, None, None),
    ]


def test_list_edits(spark):
    df = spark.createDataFrame([([1, 2, 3],), ([],), ([7],)], "s array<bigint>")
    s = F.col("s")
    got = df.select(
        nested.set_at(s, 0, F.lit(9).cast("bigint")),
        nested.pop_at(s),
        nested.pop_at(s, 0),
        nested.insert_at(s, 1, F.lit(5).cast("bigint")),
        F.concat(s, F.array(F.lit(4).cast("bigint"))),
        F.reverse(s),
    ).collect()
    assert [tuple(r) for r in got] == [
        ([9, 2, 3], [1, 2], [2, 3], [1, 5, 2, 3], [1, 2, 3, 4], [3, 2, 1]),
        ([], [], [], [5], [4], []),
        ([9], [], [], [7, 5], [7, 4], [7]),
    ]


def test_attribute_upsert(spark):
    # Made-up view attributes with a repeated key.
    rows = [([("device", "ios"), ("os", "a"), ("device", "android")],), ([],)]
    df = spark.createDataFrame(rows, "a array<struct<key:string,value:string>>")
    got = df.select(
        nested.attribute_map(F.col("a")),
        nested.upsert_entries(F.col("a"), {"os": F.lit("b"), "region": F.lit("eu")}),
    ).collect()
    assert got[0][0] == {"device": "android", "os": "a"}
    assert [tuple(e) for e in got[0][1]] == [("device", "android"), ("os", "b"), ("region", "eu")]
    assert got[1][0] == {} and [tuple(e) for e in got[1][1]] == [("os", "b"), ("region", "eu")]


def test_dates_take_the_whole_text(spark):
    got = one_col(spark, ["01-12-2010 8.26\n", "01-12-2010 8.26"]).select(dates.parse_invoice_day(F.col("s"))).collect()
    assert [r[0] for r in got] == [None, dt.date(2010, 12, 1)]
    got = one_col(spark, ["4/5/2020\n", "4/5/2020"]).select(dates.parse_slash_date(F.col("s"))).collect()
    assert [r[0] for r in got] == [None, dt.date(2020, 4, 5)]


def test_title_case_mappings(spark):
    got = one_col(spark, ["ßa", "ΑΣ", "ǆo x", "o'NEIL"]).select(text.title_case(F.col("s"))).collect()
    assert [r[0] for r in got] == ["Ssa", "Ας", "ǅo X", "O'Neil"]


def test_title_case_letters_after_letters_equal_the_lower_case_text(spark):
    texts = ["ΟΔΟΣ.ΑΒ", "ΟΔΟΣ'ΑΒ ΣΑΣ", "ΑΣ", "ΟΣ. ΣΟΣ", "Σ", "ΑΣ\u0301Β"]
    got = one_col(spark, texts).select("s", text.title_case(F.col("s")), F.lower("s")).collect()
    for original, titled, lowered in got:
        for i in range(1, len(original)):
            if original[i - 1].isalpha() and original[i].isalpha():
                assert titled[i] == lowered[i], (original, titled)
    assert got[0][1] == "Οδοσ.Αβ"
