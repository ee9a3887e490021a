"""Writers: round trips, byte-order marks, order and replacement."""

import glob
import os
import tempfile


from patronage.plans.jobs import CLEAN_SCHEMA
from patronage.plans.cleaning import clean_profiles
from patronage.sources.tables import read_table
from patronage.sources.writers import (
    read_clean_csv,
    write_clean_csv,
    write_delimited,
    write_id_lists,
)
from tests.compare import normalised


def test_clean_csv_round_trip_with_bom(spark, sf001):
    clean = clean_profiles(read_table(spark, sf001, "profiles_raw"))
    out = os.path.join(tempfile.mkdtemp(prefix="patronage-out-"), "clean")
    write_clean_csv(clean.repartition(3), out)
    write_clean_csv(clean.repartition(3), out)          # replaces earlier output
    parts = glob.glob(os.path.join(out, "part-*"))
    assert parts
    for part in parts:
        with open(part, "rb") as fh:
            assert fh.read(3) == b"\xef\xbb\xbf"
    back = read_clean_csv(spark, out, CLEAN_SCHEMA)
    assert normalised(back.collect()) == normalised(clean.collect())


def test_tab_separated_in_order(spark):
    df = spark.createDataFrame([(" PhD", 3), ("Basic", 1), ("2n Cycle", 2)],
                               "education_status string, cnt long")
    out = os.path.join(tempfile.mkdtemp(prefix="patronage-out-"), "edu")
    write_delimited(df.repartition(2), out, order=["education_status"])
    text = "".join(open(p).read() for p in sorted(glob.glob(os.path.join(out, "part-*"))))
    assert text.splitlines() == [" PhD\t3", "2n Cycle\t2", "Basic\t1"]


def test_id_lists(spark):
    df = spark.createDataFrame([("Gold", [1, 5, 9]), ("Silver", [2])],
                               "category string, ids array<long>")
    out = os.path.join(tempfile.mkdtemp(prefix="patronage-out-"), "seg")
    write_id_lists(df, out)
    text = "".join(open(p).read() for p in sorted(glob.glob(os.path.join(out, "part-*"))))
    assert sorted(text.splitlines()) == ["Gold\t1,5,9", "Silver\t2"]


def test_delimited_readers(spark, sf001):
    from patronage.sources.delimited import read_declared, read_inferred, read_positional
    clean = clean_profiles(read_table(spark, sf001, "profiles_raw"))
    out = os.path.join(tempfile.mkdtemp(prefix="patronage-out-"), "clean")
    write_clean_csv(clean.repartition(2), out)
    declared = read_declared(spark, out, CLEAN_SCHEMA)
    assert declared.count() == clean.count()
    assert normalised(declared.where("Education <> ''").collect()) == \
        normalised(clean.where("Education <> ''").collect())
    inferred = read_inferred(spark, out)
    assert inferred.columns[0] == "ID" and dict(inferred.dtypes)["Income"] == "double"
    positional = read_positional(spark, out)
    assert positional.count() == clean.count() + 2          # one header per part file


def test_text_records_round_trip(spark, sf001):
    from patronage.plans import questions
    from patronage.schema import RANKED_COLUMNS
    from patronage.sources.writers import read_text_records, write_text_records
    raw = read_table(spark, sf001, "profiles_raw")
    numbered = questions.top_wine_spenders_numbered(raw)
    out = os.path.join(tempfile.mkdtemp(prefix="patronage-out-"), "numbered")
    write_text_records(numbered, out, RANKED_COLUMNS, order=["rank"])
    back = read_text_records(spark, out, numbered.schema, free_field="Education")

    def blank_text(rows):            # null text is written as empty text
        return normalised([tuple("" if v is None and i in (3, 4) else v
                                 for i, v in enumerate(r)) for r in rows])
    assert blank_text(back.collect()) == blank_text(numbered.collect())


def test_clean_csv_keeps_odd_text(spark):
    # Made-up notes in the places of education levels.
    notes = ["two\nlines", "\n", "cr\r\nlf", "cr\ralone", 'quoted "word"', '"', ";", "a;b\n\"c\";", "back\\slash", "\\", '\\"', "tail\\",
             '\\"\n;', " PhD ", "", None, "\ufeffmark", "#note", "é漢", "'", "NA"]
    out = os.path.join(tempfile.mkdtemp(prefix="patronage-out-"), "clean")
    empty = dict.fromkeys(CLEAN_SCHEMA.names)
    rows = [{**empty, "ID": i, "Education": t, "Marital_Status": t, "Dt_Customer": t} for i, t in enumerate(notes)]
    clean = spark.createDataFrame(rows, CLEAN_SCHEMA)
    write_clean_csv(clean.repartition(2), out)
    back = read_clean_csv(spark, out, CLEAN_SCHEMA).orderBy("ID").collect()
    assert [r.asDict() for r in back] == rows
