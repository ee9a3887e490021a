"""Filter audit, fill-in-middle and compression rules against plain Python
versions. All texts are made up for the tests."""

import hashlib
import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from tests.llm.test_operators import PROSE, frame, odd_texts

SPACE = "\x20\x09-\x0d"
PIECES = ["a", "b", "Cd", "é漢", "x$", "|", " ", "  ", "\n", "\t", " ", "\x0b", "<P>", "word", "a b c", "a b c"]


def random_texts(n, longest=80):
    rnd = random.Random(7)
    return odd_texts() + ["".join(rnd.choices(PIECES, k=rnd.randrange(longest))) for _ in range(n)]


def words(text):
    return re.findall(f"[^{SPACE}]+", text or "")


def test_skip_list_finds_every_rank():
    from patronage.llm.fill_in_middle import UnitSkipList, unit_widths
    for text in random_texts(40) + ["é " * 5000]:
        units = re.findall(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+", text or "")
        widths = unit_widths((text or "").encode())
        assert widths.tolist() == [len(u) for u in units]
        ranks = range(len(units) + 1) if len(units) < 300 else (0, 1, 16, 255, 256, 4097, len(units))
        for rank in ranks:
            assert UnitSkipList(widths).code_points_before(rank) == len("".join(units[:rank]))


def arranged(text, doc_id):
    """One text arranged by the plain rules: (n, form, prefix, middle, output)."""
    text = text or ""
    units = re.findall(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_fill_in_middle_equals_plain_version_and_is_undone(spark):
    from patronage.llm.fill_in_middle import fill_in_middle, restored_text
    docs = frame(spark, random_texts(300)).union(spark.createDataFrame([(None, PROSE, None, None, None)], frame(spark, []).schema))
    rows = (docs.select("doc_id", "text", fill_in_middle(F.col("text"), F.col("doc_id")).alias("a"))
            .select("*", restored_text(F.col("a.output"), F.col("a.form")).alias("back")).collect())
    assert len(rows) == 301 + len(odd_texts())
    for r in rows:
        assert tuple(r["a"]) == arranged(r["text"], r["doc_id"])
        assert r["back"] == (r["text"] or "")
    assert {r["a"]["form"] for r in rows} == {"plain", "spm", "psm"}
    assert docs.limit(0).select(fill_in_middle(F.col("text"), F.col("doc_id"))).count() == 0


def test_quality_counts_equal_plain_version(spark):
    from patronage.llm.compression_rules import fails_base_rules, quality_measures
    docs = frame(spark, random_texts(300))
    rows = docs.select("text", quality_measures(F.col("text")).alias("m")).select("text", "m.*", fails_base_rules(F.col("m")).alias("fails")).collect()
    for r in rows:
        text, w = r["text"] or "", words(r["text"])
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        number = {x: 0 for x in windows}
        for x in windows:
            number[x] += 1
        repeated = {i + k for i, x in enumerate(windows) if number[x] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r["fails"] == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
    assert docs.limit(0).select(quality_measures(F.col("text"))).count() == 0


def test_bands_reject_repetition_and_noise_anywhere():
    import zstandard

    from patronage.llm.compression_rules import measure
    rnd = random.Random(3)
    vocabulary = ["".join(rnd.choices("etaoinshrdlu", k=rnd.randrange(2, 9))) for _ in range(700)]
    prose = " ".join(rnd.choices(vocabulary, k=3000)).encode()
    in_band = lambda text: measure(text, zstandard.ZstdCompressor(level=3))[-1]
    noise = bytes(rnd.choices(range(33, 127), k=4096))
    assert in_band(prose) and in_band(prose[:900]) and in_band(b"") and in_band(b"Short note.")
    assert not in_band(b"buy now " * 300) and not in_band(noise)
    for part in (b"buy now " * 600, noise):  # a bad stretch in a text whose ratio as a whole is fine
        assert not in_band(prose + part + prose)


def expected_audit(docs, labels):
    """Run all orders filter by filter over plain rows."""
    def fails(doc_id, text):
        w, t = words(text), text or ""
        return {"A": len(w) < 100, "B": 100 * len(set(w)) < 80 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 10 * len(t),
                "D": bool(re.search("[#$%&*|]", t)),
                "E": doc_id is not None and any(i is not None and i < doc_id and (x or "") == t for i, x, _ in docs)}
    named = [label for label in labels if label[0] is not None]
    judged = [(lang or "", fails(i, t), any(d == i and q == 1 for d, q, _ in named), any(d == i and x == 1 for d, _, x in named))
              for i, t, lang in docs]
    out = {}
    for part in {j[0] for j in judged}:
        rows, total = [j for j in judged if j[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if r[1][f]]
                left = [r for r in left if not r[1][f]]
                failing = [r for r in rows if r[1][f]]
                total[f] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(sum(r[1].values()) == 1 for r in failing),
                                                   sum(r[2] for r in gone), sum(r[3] for r in gone)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(total[order[step - 1]])
    return out


def test_filter_audit_equals_running_every_order(spark):
    from patronage.llm.filter_audit import audit_text_filters
    rnd = random.Random(5)
    texts = odd_texts() + [" ".join(f"{rnd.choice(['w', 'W', '#'])}{rnd.randrange(k)}" for _ in range(rnd.choice([20, 150]))) for k in (40, 900) * 12]
    docs = [(i, t, rnd.choice(["en", "de", "", None])) for i, t in enumerate(texts + texts[-9:])]
    docs += [(3, PROSE, "en"), (3, PROSE, "en"), (None, PROSE, "en"), (None, None, None)]
    labels = [(i, rnd.choice([0, 1, None]), rnd.choice([0, 1, None])) for i in range(0, len(docs), 2)] + [(4, 1, 0), (None, 1, 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumn("digest", F.lit("clash")).withColumn("A", F.lit("clash"))
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int").withColumn("lang", F.lit("clash"))
    rows = audit_text_filters(table, marks).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in rows} == expected_audit(docs, labels)
    assert len(rows) == 3 * 600
    assert audit_text_filters(table.limit(0), marks).count() == 0
    assert audit_text_filters(table, marks.limit(0)).agg(F.sum("good_lost")).first()[0] == 0
