"""The corpus operators on small rows, against plain Python versions. All
texts, names, numbers and credentials are made up for the tests."""

import os
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = "The grey heron stood by the river all morning and watched the water go past without moving a feather"


def frame(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "en", "s", 0) for i, t in enumerate(texts)], SCHEMA)


def odd_texts():
    return [None, "", " \n\t", "é", PROSE, PROSE, PROSE + " then", "x" * 50_000, "word " * 9_000, "a\nb\n\nc"]


@pytest.fixture
def odd_docs(spark):
    """Odd texts, with a null ID, a repeated row and a column whose name clashes."""
    docs = frame(spark, odd_texts()).union(frame(spark, [PROSE, None], 4))
    return docs.union(spark.createDataFrame([(None, PROSE, None, None, None)], SCHEMA)).withColumn("id", F.lit("clash"))


def test_near_duplicates_equal_brute_force(spark):
    from patronage.llm.simhash_dedup import near_duplicates, text_fingerprint
    words = PROSE.split() * 20
    texts = odd_texts() + [" ".join(words[:k] + ["new"] + words[k:]) for k in range(0, 300, 9)] + [f"text number {i}" for i in range(40)]
    prints = [text_fingerprint(t, 4) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 4:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = defaultdict(lambda: len(texts))
    for i, g in enumerate(group):
        smallest[g] = min(smallest[g], i)
    got = {r["id"]: r["component"] for r in near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: smallest[g] for i, g in enumerate(group)}


def test_fingerprints_by_hand():
    from xxhash import xxh64_intdigest

    from patronage.llm.simhash_dedup import text_fingerprint
    as_unsigned = lambda x: x & (2 ** 64 - 1)
    assert text_fingerprint(None, 4) == text_fingerprint(" \n", 4) == 0
    assert as_unsigned(text_fingerprint("ONE  two", 4)) == xxh64_intdigest(b"one two", 42)
    assert as_unsigned(text_fingerprint("É b c\td", 4)) == xxh64_intdigest("É b c d".encode(), 42)


def test_components_of_a_chain_and_a_star(spark):
    from patronage.llm.components import connected_components
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (3, 2), (None, 5)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {100 + i: 100 for i in range(40)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


SECRETS = ["token=a password=abcdefg", "secret=token: abcdefgh", 'PassWord="é" API_KEY : \'abc.def-1\' AKIA' + "Q" * 16,
           "é" + "0123456789abcdef" * 3 + "g", "token=secret=abcdefgh apikey=zzzzzz", "AKIA12 deadbeef", "AKIAAKIA" + "7" * 14]


def expected_spans(text):
    found = []
    for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text or "", re.I | re.A):
        found += [(m.start(), 0, m.end())] if len(m[2]) >= 6 else []
    for number, pattern, least in ((1, "AKIA[A-Z0-9]+", 20), (2, "[0-9a-f]+", 24)):
        found += [(m.start(), number, m.end()) for m in re.finditer(pattern, text or "") if len(m[0]) >= least]
    return sorted(found)


def test_secrets_equal_a_full_search(spark, odd_docs):
    from patronage.llm.secret_scan import BASE_RULES, find_secrets
    docs = frame(spark, SECRETS, 100).withColumn("id", F.lit("clash")).union(odd_docs)
    rows = find_secrets(docs, rules=BASE_RULES).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert [tuple(s) for s in r["secrets"]] == expected_spans(r["text"]), r["text"][:80]


def test_trigram_queries():
    from patronage.llm.secret_scan import trigram_query
    assert trigram_query("[0-9a-f]{24,}") == []
    assert trigram_query("AKIA[A-Z0-9]{16,}") == [[frozenset({"aki", "kia"})]]
    assert trigram_query("(abcd|xyz)+q") == [[frozenset({"abc", "bcd"}), frozenset({"xyz"})]] or trigram_query("(abcd|xyz)+q") == []


def test_masks_cover_overlapping_spans(spark):
    from patronage.llm.secret_scan import find_secrets, mask_secrets
    text = "é token = \"" + "ab12" * 10 + "\" end"
    row = find_secrets(frame(spark, [text, "plain", None])).select(mask_secrets(F.col("text"), F.col("secrets")).alias("t")).collect()
    assert {r["t"] for r in row} == {'é [secret]" end', "plain", None}


def test_masks_leave_no_line_of_a_private_key(spark):
    from patronage.llm.secret_scan import find_secrets, mask_secrets
    # Made-up keys: no real key has these lines.
    lines = ["MIIB+made/up" + "Qx7" * 17 + c for c in "abc"] + ["Zz9w=="]
    begin, end = "-----BEGIN {}-----", "-----END {}-----"
    texts, wanted = [], []
    for kind in ("PRIVATE KEY", "RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK"):
        for fields in ([], ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B", ""]):
            for gap in ("\n", "\r\n", "\\n", " ", "\n  > "):
                key = [begin.format(kind), *fields, *lines]
                texts += [f"é {gap.join([*key, end.format(kind)])} then", f"é {gap.join(key)}\nThen it went on."]
                wanted += ["é [secret] then", "é [secret]\nThen it went on."]
    texts += ["see -----BEGIN PRIVATE KEY----- in a file", begin.format("PRIVATE KEY") + ("\n" + lines[0]) * 20_000 + "\n" + end.format("PRIVATE KEY"),
              begin.format("PRIVATE KEY") + "\n" + lines[0] + "\n\nA text. " + begin.format("PRIVATE KEY") + "\n" + lines[1]]
    wanted += ["see [secret] in a file", "[secret]", "[secret]\n\nA text. [secret]"]
    rows = find_secrets(frame(spark, texts)).select("doc_id", mask_secrets(F.col("text"), F.col("secrets")).alias("t")).collect()
    assert [r["t"] for r in sorted(rows)] == wanted


def test_packing_is_an_exact_round_trip(spark, odd_docs):
    from tokenizers import Tokenizer

    from patronage.llm.packing import pack_documents
    docs = frame(spark, [t for t in odd_texts()] + ["a  b <|endoftext|> c", "it's\r\n  done "])
    pieces = pack_documents(docs, window=256).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["id"]].append((p["start"], np.frombuffer(bytes(p["ids"]), "<u4").tolist()))
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for r in docs.collect():
        ids = sum((i for _, i in sorted(by_doc[r["doc_id"]])), [])
        assert ids == [*plain.encode(r["text"] or "", add_special_tokens=False).ids, 1]
    for spans in by_sequence.values():
        ends = [a + n for a, n in sorted(spans)]
        assert [a for a, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert sum(p["start"] == 0 for p in pack_documents(odd_docs).collect()) == odd_docs.count()
    assert pack_documents(docs.limit(0)).count() == 0


def test_packing_wastes_little():
    from patronage.llm.packing import pack_lengths
    for lengths in (np.random.default_rng(1).lognormal(6, 1.2, 5000).astype(int) + 1, np.full(4000, 1500)):
        sequences = list(pack_lengths(lengths, 2048))
        assert sum(n for s in sequences for _, _, n in s) == lengths.sum()
        assert lengths.sum() > 0.99 * 2048 * len(sequences)


def test_chain_marginals_equal_all_labellings():
    from itertools import product

    from patronage.llm.line_quality import chain_marginals
    odds, steps = np.array([0.3, -1.2, 2.0, 0.1, -0.4]), np.array([[0.7, -0.2], [-0.5, 0.9]])
    got, joint = chain_marginals(odds, np.array([3, 2]), steps)
    for first, last in ((0, 3), (3, 5)):
        weight = {y: np.exp(sum(odds[first + i] * v for i, v in enumerate(y)) + sum(steps[a, b] for a, b in zip(y, y[1:])))
                  for y in product((0, 1), repeat=last - first)}
        for i in range(last - first):
            assert got[first + i] == pytest.approx(sum(w for y, w in weight.items() if y[i]) / sum(weight.values()))
        assert joint[first + 1][1, 0] == pytest.approx(sum(w for y, w in weight.items() if y[:2] == (1, 0)) / sum(weight.values()))


def test_quality_on_held_out_documents(spark, data_root):
    from patronage.llm.queries import document_quality
    folder = os.path.join(data_root, "sf0.1")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [(labels[r["doc_id"]], r["predicted"]) for r in document_quality(spark, folder).where("held_out").collect() if r["doc_id"] in labels]
    assert sum(a == b for a, b in rows) > 0.97 * len(rows)
    assert sum(b == 0 for a, b in rows if a == 0) > 0.9 * sum(a == 0 for a, _ in rows)


def test_quality_of_odd_rows(spark, odd_docs):
    from patronage.llm.line_quality import fit, quality_score
    labelled = spark.createDataFrame([(PROSE, 1), ("BUY!! NOW!! " * 9, 0), (None, 1), ("", None)], "text string, quality int")
    for model in (fit(labelled), fit(labelled.limit(0)), fit(labelled.where("quality = 1"))):
        scores = [r[0] for r in odd_docs.select(quality_score(F.col("text"), model)).collect()]
        assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)


def test_shards_are_even_and_keep_copies_together(spark, odd_docs):
    from patronage.llm.balanced_shards import balanced_shards
    texts = [f"{i} " * (i % 90 + 1) for i in range(3000)] + ["copy"] * 200
    rows = balanced_shards(frame(spark, texts), 7).collect()
    bytes_in, slots, shard_of = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r["size"] == len(texts[r["id"]]) + 8
        bytes_in[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        shard_of[texts[r["id"]]].add(r["shard"])
    assert max(bytes_in.values()) - min(bytes_in.values()) <= 16 and len(bytes_in) == 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())
    assert balanced_shards(odd_docs, 3).count() == odd_docs.count()
    assert balanced_shards(odd_docs.limit(0), 3).count() == 0


def test_a_large_group_of_copies_leaves_shards_even(spark):
    from patronage.llm.balanced_shards import balanced_shards
    docs = spark.range(240_000).select("id", F.when(F.col("id") < 20_000, "copy " * 20).otherwise(
        F.concat(F.repeat(F.lit("ab "), (F.col("id") % 40).cast("int")), F.col("id").cast("string"))).alias("text"))
    sizes = [r["n"] for r in balanced_shards(docs, 7, "id").groupBy("shard").agg(F.sum("size").alias("n")).collect()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 16


def test_sample_collisions_estimate_weighted_similarity():
    from patronage.llm.fingerprints import weighted_samples
    rng = np.random.default_rng(3)
    terms = rng.integers(0, 2 ** 63, 400).astype(np.uint64)
    for cut in (100, 250, 380):
        one, two = rng.integers(1, 9, 400), rng.integers(1, 9, 400)
        one[cut:], two[:400 - cut] = 0, 0
        got = (weighted_samples(terms[one > 0], one[one > 0], 2048) == weighted_samples(terms[two > 0], two[two > 0], 2048)).mean()
        assert got == pytest.approx(np.minimum(one, two).sum() / np.maximum(one, two).sum(), abs=0.04)


def test_fingerprints_of_odd_rows(spark, odd_docs):
    from patronage.llm.fingerprints import fingerprint, likeness
    rows = odd_docs.withColumn("f", fingerprint(F.col("text"))).withColumn("same", likeness(F.col("f"), F.col("f"))).collect()
    assert len(rows) == odd_docs.count() and all(r["same"] == 1 for r in rows)
    assert len({r["f"] for r in rows if r["text"] == PROSE}) == 1


def test_search_equals_all_inner_products(spark):
    from patronage.llm.topk_search import top_inner_products
    rng = np.random.default_rng(5)
    rows = rng.integers(-9, 9, (4000, 6))
    rows[1000:1300] = rows[0]  # ties
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)] + [(9000, None), (9001, [1, None, 1, 1, 1, 1])], "id long, vector array<int>")
    got = defaultdict(list)
    for r in top_inner_products(vectors, vectors.where("id % 500 = 0"), 20, vectors_at_once=1500, queries_at_once=3).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["id"], r["score"]))
    for q in range(0, 4000, 500):
        scores = rows @ rows[q]
        best = sorted((i for i in range(4000) if i != q), key=lambda i: (-scores[i], i))[:20]
        assert got[q] == [(i, scores[i]) for i in best]
    assert len(top_inner_products(vectors.limit(3), vectors.limit(1), 20).collect()) == 2
    assert top_inner_products(vectors.limit(0), vectors.limit(0), 20).count() == 0


def test_urls(spark):
    from patronage.llm.queries import URL_RULES
    from patronage.llm.url_filter import judge_url
    cases = {
        "http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://a.net/fr/#/es/": ("a.net", "/fr/", "net/fr/", "block"),
        "https://a.com": ("a.com", "", None, "allow"),
        "https://casinos.org/a": ("casinos.org", "/a", None, "allow"),
        "https://my-casino.org/a": ("my-casino.org", "/a", None, "block"),
        "https://free.org/free": ("free.org", "/free", None, "allow"),
        "https://free.org/pills": ("free.org", "/pills", None, "block"),
        "https://blog.adult-x.example.net/en/1": ("blog.adult-x.example.net", "/en/1", None, "block"),
        "https://Poker.org": ("poker.org", "", None, "block"),
        "https://adult-education.org/a": ("adult-education.org", "/a", None, "allow"),
        "https://essex.org/adult": ("essex.org", "/adult", None, "allow"),
        "https://gambling-help.org/": ("gambling-help.org", "/", None, "allow"),
        "https://best-gambling.org/": ("best-gambling.org", "/", None, "block"),
        "https://a.org/kredit/kostenlos": ("a.org", "/kredit/kostenlos", None, "block"),
        "https://a.org/kredit/vergleich": ("a.org", "/kredit/vergleich", None, "allow"),
        "https://a.org/web-erotik?x": ("a.org", "/web-erotik", None, "block"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(u,) for u in cases], "url string").select("url", judge_url(F.col("url"), URL_RULES).alias("j")).collect()
    assert {r["url"]: tuple(r["j"]) for r in rows} == cases


def test_token_ids_equal_sentencepiece(spark, odd_docs):
    from sentencepiece import SentencePieceProcessor

    from patronage.llm.sentencepiece_codec import decode, encode, model_path, round_trip
    exact = SentencePieceProcessor(model_file=model_path(None))
    docs = odd_docs.union(frame(spark, ["  a  b ", "日本 🎉 \x00", "▁x▁ <s>", " lead"]).withColumn("id", F.lit("")))
    both = docs.withColumn("ids", encode(F.col("text"))).withColumn("back", decode(F.col("ids")))
    for r in both.withColumn("trip", round_trip(F.col("text"))).collect():
        assert r["ids"] == exact.encode(r["text"] or "") and r["back"] == exact.decode(r["ids"])
        assert r["trip"]["ids"] == r["ids"] and r["trip"]["restored"] == (r["back"] == (r["text"] or ""))


def test_surrogates(spark, odd_docs):
    from patronage.llm.surrogates import replace_personal_data
    texts = ["Ask Ann.Lee@mail.example.com or ANN.LEE@MAIL.EXAMPLE.COM, not al@mail.example.com.",
             "Call +1 (017) 555-7713 today", "Pay 4539148803436467 or 4539 1488 0343 6467", "From 10.0.0.1 and 255.12.1.9.",
             "Mrs. Jane Roe met Mr Roe, and later Mrs. Jane Roe", "Госпожа Иванова"]
    rows = {r["doc_id"]: r for r in replace_personal_data(frame(spark, texts, 100), "key").collect()}
    out = [rows[100 + i]["text"] for i in range(len(texts))]
    one, two, three = re.findall(r"\S+@\S+(?=[ .,])", out[0])
    assert one.lower() == two.lower().rstrip(",") and two.isupper() and three != one and "lee" not in out[0].lower()
    assert re.fullmatch(r"Call \+\d \(\d{3}\) \d{3}-\d{4} today", out[1]) and "7713" not in out[1]
    cards = re.findall(r"\d[\d ]{14,}\d", out[2])
    assert cards[0] == cards[1].replace(" ", "") != "4539148803436467"
    assert sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(cards[0]))) % 10 == sum(
        sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed("4539148803436467"))) % 10
    assert all(int(n) < 256 for n in re.findall(r"\d+", out[3])) and "10.0.0.1" not in out[3]
    names = re.findall(r"Mrs?\.? (\w+ ?\w*)", out[4])
    assert names[0] == names[2] and "Roe" not in out[4]
    assert re.fullmatch(r"Госпожа [А-Я][а-я]+", out[5]) and "Иванова" not in out[5]
    same = replace_personal_data(odd_docs, "key")
    assert same.columns == [*odd_docs.columns, "n_replaced"] and same.agg(F.sum("n_replaced")).first()[0] == 0
    assert same.count() == odd_docs.count()


def test_few_letters_force_new_draws(spark):
    from patronage.llm.surrogates import draw_surrogates
    entities = spark.createDataFrame([("email", f"{c}@{d}.c") for c in "abcdefghijkl" for d in "xyz"], "kind string, entity string")
    rows = draw_surrogates(entities, "key").collect()
    made = {r["surrogate"] for r in rows}
    assert len(made) == len(rows) == 36 and not made & {r["entity"] for r in rows}


def test_entities_that_use_up_their_form_get_surrogates(spark):
    from patronage.llm.surrogates import draw_surrogates
    digits = "123456789"
    entities = spark.createDataFrame(
        [("network", f"{a}.{b}.{c}.{d}") for a in digits for b in digits for c in digits for d in digits]
        + [("email", f"{chr(97 + i // 26)}@{chr(97 + i % 26)}.c") for i in range(676)], "kind string, entity string")
    rows = draw_surrogates(entities, "key").collect()
    made = {r["surrogate"] for r in rows}
    assert len(made) == len(rows) == 9 ** 4 + 676 and not made & {r["entity"] for r in rows}


def test_pipeline_stages(spark, data_root, tmp_path):
    import corpus_pipeline
    folder = os.path.join(data_root, "odd")
    docs, columns, ids = spark.read.parquet(f"{folder}/documents.parquet"), None, None
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = columns or docs.columns
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{i}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/{i}")
        assert i == 3 or docs.columns == columns
        assert 0 < docs.select("doc_id").distinct().count() <= before.count()


def test_surrogates_for_every_form_of_number(spark):
    from ipaddress import ip_address

    from patronage.llm.surrogates import replace_personal_data
    # Made-up numbers and addresses.
    numbers = ["+14155552671", "4155552671", "+44 7911 123456", "+33 1 42 68 53 00", "+49 30 12345678", "+49 (0)30 12345678",
               "+1 (017) 555-7713", "(415) 555-2671", "07911 123456", "01 42 68 53 00", "030/12345678", "612 345 678",
               "8 (495) 123-45-67", "210 1234567", "3782 822463 10005"]
    networks = ["2001:db8::8a2e:370:7334", "2001:0db8:0000:0000:0000:ff00:0042:8329", "fe80::1"]
    plain = ["at 12:30:45 on 01.02.2024 10:30", "std::string a::b", "1700000000 rows, 12 000 000 in all"]
    texts = [f"é {x}, 12 then." for x in numbers + networks] + plain
    rows = sorted(replace_personal_data(frame(spark, texts), "key").select("doc_id", "text", "n_replaced").collect())
    for old, row in zip(numbers + networks, rows):
        new = row["text"].removeprefix("é ").removesuffix(", 12 then.")
        assert row["n_replaced"] == 1 and new != old and len(new) == len(old), (old, row)
        if old in networks:
            ip_address(new)
        else:
            assert re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", old)
    assert [r["text"] for r in rows[-3:]] == plain


def test_untitled_mentions_get_the_surrogate_of_the_name(spark):
    from patronage.llm.surrogates import replace_personal_data
    # Made-up people.
    texts = ["Mrs. Jane Roe came. Jane Roe's dog and Jane Roesen too. Dr. Jane Roe said so.", "Jane Roe alone",
             "Prof. Dr. Ann Poe and Ann Poe", "Frau Dr. Eva Moe, Eva Moe", "Mr. Kim Loe, Mrs. Kim Loe, Kim Loe"]
    rows = sorted(replace_personal_data(frame(spark, texts), "key").select("doc_id", "text", "n_replaced").collect())
    first = re.fullmatch(r"Mrs\. (\w+ \w+) came\. (.+)'s dog and Jane Roesen too\. Dr\. (.+) said so\.", rows[0]["text"])
    assert first and first[1] == first[2] == first[3] != "Jane Roe"
    assert rows[1]["text"] == texts[1]
    assert re.fullmatch(r"Prof\. Dr\. (\w+ \w+) and \1", rows[2]["text"]) and "Poe" not in rows[2]["text"]
    assert re.fullmatch(r"Frau Dr\. (\w+ \w+), \1", rows[3]["text"]) and "Moe" not in rows[3]["text"]
    assert "Loe" not in rows[4]["text"] and [r["n_replaced"] for r in rows] == [3, 0, 2, 2, 3]


def test_one_row_of_each_near_duplicate_group_stays(spark):
    from corpus_pipeline import drop_near_duplicates
    rows = [(1, PROSE), (1, PROSE), (None, PROSE), (None, "alone without an ID"), (None, "alone without an ID"),
            (3, "two texts of one ID"), (3, "which have nothing in common")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA)
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted(
        (i or 0, t) for i, t in {rows[0], *rows[3:]})
