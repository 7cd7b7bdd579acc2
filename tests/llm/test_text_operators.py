"""Text operators against brute force, exact round trips and the tokenizer libraries. All texts are made up."""

from __future__ import annotations

import base64
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from dropledger.llm import byte_bpe, language_id, mixing, near_duplicates, page_text, quality, secrets, token_files
from dropledger.session import scratch_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCS = "doc_id long, text string, source string, ids int, score string"
ODD = ["", None, " \n\t ", "'re the y'all's", "a" * 3000, "<|endoftext|> Ünïcode 日本 １２３ 🎉", "x  \n\n y "]


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts and odd ones, repeated, with columns whose names clash with the operators'."""
    pick = random.Random(5)
    words = ["The", "cat's", " sat", "\n", "'ll", "42", "?!", "é", "under ", "  "]
    texts = ODD + ["".join(pick.choices(words, k=30)) for _ in range(40)]
    return spark.createDataFrame([(i // 2, texts[i // 2], None, 1, "x") for i in range(2 * len(texts))], DOCS)


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_byte_bpe_equals_the_library_and_decodes(docs, folder):
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, path)
    for row in encoded.collect():
        assert row.ids == library.encode_ordinary(row.text or "")
    for row in byte_bpe.decode_ids(encoded, path).collect():
        assert bytes(row.decoded).decode() == (row.text or "")
        assert row.digits == " ".join(map(str, library.encode_ordinary(row.text or "")))
    assert byte_bpe.encode_texts(docs.limit(0), path).count() == 0


def test_token_files_hold_all_documents_in_order(spark, docs, folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    library, start, expected = Tokenizer.from_file(path), 0, []
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 1]
        expected.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    for rows, wanted in ((docs, expected), (docs.limit(0), [])):
        place = scratch_path(spark, "tokens")
        manifest = token_files.write_token_files(rows, path, place, end_id=1)
        assert sorted(map(tuple, token_files.token_file_digests(manifest, place).collect())) == wanted


def test_languages_are_told_apart(spark, docs):
    pick = random.Random(1)
    words = {"xx": ["kra", "tok", "zul", "brak"], "yy": ["lia", "mea", "sori", "une"]}
    text = lambda lang: " ".join(pick.choices(words[lang], k=20))
    known = spark.createDataFrame([(i, text(lang), lang) for i in range(40) for lang in words], "doc_id long, text string, lang string")
    model = language_id.fit_languages(known)
    unseen = spark.createDataFrame([(i, text(lang), lang) for i in range(20) for lang in words], known.schema)
    assert language_id.identify_languages(unseen, model).where("lang = lang_pred").count() == 40
    found = {r.text: (r.lang_pred, r.score) for r in language_id.identify_languages(docs, model).collect()}
    assert found[None] == found[""] == found[" \n\t "] == ("und", 0.0)
    nothing = language_id.fit_languages(known.limit(0))
    assert language_id.identify_languages(known, nothing).where("lang_pred <> 'und'").count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(12):
        base = pick.choices(words, k=120)
        for changes in (0, 0, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(changes):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append(" ".join(copy))
    texts += [None, None, "", "", "one two", "One, two!"]
    shingles = [{tuple((t or "").lower().replace(",", "").replace("!", "").split()[i : i + 5]) for i in range(max(1, len((t or "").split()) - 4))} - {()} for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(shingles):
            for j, b in enumerate(shingles):
                if a and b and len(a & b) >= 0.8 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[g] == g for g in group):
            break
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(table).orderBy("doc_id").collect()
    assert [r.group_id for r in found] == group
    assert [r.kept for r in found] == [g == i for i, g in enumerate(group)]
    assert near_duplicates.near_duplicates(table.limit(0)).count() == 0


def test_copies_that_repeat_a_passage_are_found(spark):
    pick = random.Random(12)
    texts = []
    for _ in range(40):
        words = [f"w{pick.randrange(10**6)}" for _ in range(200)]
        texts += [" ".join(words), " ".join(words[:60] * 200 + words[60:])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_duplicates.near_duplicates(table).where("kept").count() == 40


def test_secrets_are_masked_and_numbers_kept(spark):
    # Made-up credentials in made-up sentences.
    pick = random.Random(9)
    value = lambda: "".join(pick.choices("0123456789abcdef", k=24))
    rows = [(i, f'set token = "{value()}" here', "s") for i in range(60)] + [(i, f"card {pick.randrange(10**15, 10**16)} is fine", "s") for i in range(60, 120)]
    rows += [(200, None, None), (201, "", "s"), (202, "no digits at all", "s")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    forest = secrets.fit_forest(secrets.issuer_findings(table))
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(secrets.find_secrets(table, forest)).collect()}
    assert all(masked[i] == 'set token = "[secret]" here' for i in range(60))
    assert all(masked[i] == text for i, text, _ in rows[60:])
    assert secrets.fit_forest(secrets.issuer_findings(table.limit(0))) == "1.0"


def test_secrets_are_told_by_form_and_surroundings(spark):
    # All credentials here are made up for the test.
    pick = random.Random(6)
    value = lambda n, of="ABCDEFGHabcdefgh234567": "".join(pick.choices(of, k=n))
    pem = "\n" + "\n".join(value(64) for _ in range(20)) + "\n"
    jwt = f"eyJ{value(20)}.eyJ{value(40)}.{value(43)}"
    key, github, bearer = "AKIA" + value(16, "ABCDEFGH"), "ghp_" + value(36), value(32)
    cases = [
        (f"-----BEGIN RSA PRIVATE KEY-----{pem}-----END RSA PRIVATE KEY----- end", "-----BEGIN RSA PRIVATE KEY-----[secret]-----END RSA PRIVATE KEY----- end"),
        (f'private_key: "-----BEGIN PRIVATE KEY-----{pem}', 'private_key: "-----BEGIN PRIVATE KEY-----[secret]\n'),
        (f"Authorization: Bearer {bearer}", "Authorization: Bearer [secret]"),
        (f"see {jwt} there", "see [secret] there"),
        (f"/page?auth={jwt}", "/page?auth=[secret]"),
        ("postgres://app:tiger@db:5432/app", "postgres://[secret]@db:5432/app"),
        (f"use {key} and {github}.", "use [secret] and [secret]."),
        ("the bearer of news at http://host:8080/a", "the bearer of news at http://host:8080/a"),
    ]
    table = spark.createDataFrame([(i, text, "s") for i, (text, _) in enumerate(cases)], "doc_id long, text string, source string")
    masked = secrets.mask_secrets(secrets.find_secrets(table, "0.0")).orderBy("doc_id").collect()
    assert [r.text for r in masked] == [expected for _, expected in cases]
    plain = spark.createDataFrame([("password=correcthorse", "s")], "text string, source string")
    assert secrets.issuer_findings(plain).first().label == 1


def test_mix_stays_within_one_block(spark):
    sizes = {"a": 300, "b": 90, "c": 60, None: 10}
    table = spark.createDataFrame([(f"{s}{i}", s) for s, n in sizes.items() for i in range(n)], "doc_id string, source string")
    shares = spark.createDataFrame([("a", 5), ("b", 3), ("c", 2), (None, 1)], "source string, share int")
    mixed = mixing.mix_sources(table, shares, block=3).collect()
    assert len(mixed) == sum(sizes.values())
    for name, share in (("a", 5), ("b", 3), ("c", 2), (None, 1)):
        slots = sorted({(r.mix_slot, r.mix_block) for r in mixed if r.source == name})
        assert [b for _, b in slots] == list(range(-(-sizes[name] // 3)))
        for slot, block in slots:
            assert abs(block - slot * share / 11) < 1 and abs(block + 1 - (slot + 1) * share / 11) < 1
    assert len({r.mix_slot for r in mixed}) == sum(-(-n // 3) for n in sizes.values())
    assert mixing.mix_sources(table, shares.limit(0)).where("mix_slot is not null").count() == 0


def test_prepared_documents_keep_their_place_in_the_mix(spark):
    rows = [(i, f"text {i}", "ab"[i % 10 == 0]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    expected = {r.doc_id: r.mix_slot for r in mixing.mix_sources(docs, mixing.smoothed_shares(docs)).collect()}
    place = scratch_path(spark, "mix")
    corpus_pipeline.token_ids(spark, corpus_pipeline.mixed_sources(spark, docs, ""), "").write.parquet(place)
    found = spark.read.parquet(place).collect()
    assert len(found) == 600 and all(r.ids and r.mix_slot == expected[r.doc_id] for r in found)


def test_quality_ranks_unseen_texts(spark, docs):
    pick = random.Random(4)
    plain = [f"word{i}" for i in range(60)]
    marks = {0: ["awful"], 1: ["!!!", "|"], 2: ["fine"]}
    text = lambda grade: " ".join(pick.choices(plain, k=25) + marks[grade])
    rows = [(i, text(i % 3), i % 3) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.fit_quality(table.where("doc_id < 450"), table)
    graded = quality.grade_texts(table.where("doc_id >= 450"), model)
    assert graded.where("kept = (grade = 2)").count() >= 145
    means = [r[1] for r in graded.groupBy("grade").agg(F.avg("expected_grade")).orderBy("grade").collect()]
    assert means == sorted(means)
    assert quality.grade_texts(docs, model).count() == docs.count()


def test_main_text_of_pages(spark):
    article = "<h1>Title &amp; more</h1><p>First  long\nparagraph of the story.<br>Still first.<p class='ad'>Buy now<p>Second one &lt;here&gt;."
    page = lambda body: f"<html><head><title>t</title></head><body><nav><ul><li><a href=/>Home</a></li><li><a>News</a></li></ul></nav><div class=\"ad\">Cheap words for sale</div>{body}<footer>All rights</footer>"
    weights = page_text.fit_weights([page(f"<article>{article}</article>")] * 3)
    expected = "Title & more\nFirst long paragraph of the story. Still first.\nSecond one <here>."
    pages = [page(f"<article>{article}</article>"), page(f"<div id=story>{article}</div>"), "", None, "<nav><a>Only</a></nav>", "<script>if (a<b) x()"]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    got = [(r.text, r.n_chars) for r in page_text.extract_pages(table, weights).orderBy("page_id").collect()]
    assert got == [(expected, len(expected))] * 2 + [("", 0)] * 4


def test_layout_classes_do_not_hide_the_article():
    story = "<h1>Title</h1><p>First paragraph of the story.</p><p>Second paragraph of the story.</p>"
    side = "<div class=sidebar><p>Other news</p></div>"
    page = lambda body, of="": f"<html><body {of}><nav><a href=/>Home</a></nav>{body}</body></html>"
    weights = page_text.fit_weights([page(f"<article>{story}</article>")] * 3)
    expected = "Title\nFirst paragraph of the story.\nSecond paragraph of the story."
    pages = [
        page(f"<div>{story}{side}</div>", "class='right-sidebar'"),
        page(f"<main class=no-sidebar>{story}{side}</main>"),
        page(f"<div class='content with-sidebar'>{story}{side}</div>"),
        page(f"<form id=form1><article class=has-comments>{story}</article>{side}</form>"),
        page(f"<div class=post><header>{story[:14]}</header>{story[14:]}</div>"),
        page(f"<div>{story}<div class=comments>{'<p>Readers write more than the author did.</p>' * 9}</div></div>"),
    ]
    assert [page_text.main_text(p, weights) for p in pages] == [expected] * len(pages)


def test_words_are_not_masked_as_secrets(spark):
    """Only the credentials, which are made up for this test, go; equal characters elsewhere stay."""
    texts = {
        "The office bearer responsibilities are many.": None,
        "ftp://a:b@host serves data:base64": "ftp://[secret]@host serves data:base64",
        "Authorization: Bearer abcdefgh12345678ijkl": "Authorization: Bearer [secret]",
    }
    table = spark.createDataFrame([(t, "web") for t in texts], "text string, source string")
    masked = secrets.mask_secrets(secrets.find_secrets(table, "0D"))
    assert [r.text for r in masked.select("text").collect()] == [new or old for old, new in texts.items()]


def test_pipeline_keeps_columns_of_any_name(spark, tmp_path):
    names = ["findings", "mix_slot", "mix_block", "has_letter", "score", "lang_pred", "ids"]
    words = "one two three four five six seven eight nine ten".split()
    rows = [(i, f"Text {words[i]} tells of {words[-i]} things that {words[i]} of us know.", "en", "web", 50, *[f"{n}{i}" for n in names]) for i in range(10)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{n} string" for n in names)).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(found) == 10
    for r in found:
        assert [r[n] for n in names] == [f"{n}{r.doc_id}" for n in names]
        assert len(r["ids_"]) > 5 and r["mix_slot_"] >= 0


def test_folders_of_spark_are_found_by_arrow():
    addresses = {
        "/mnt/a b": "/mnt/a b",
        "file:///mnt/x": "/mnt/x",
        "file:/mnt/x": "/mnt/x",
        "dbfs:/ckpt/x": "/dbfs/ckpt/x",
        "s3a://bucket/x": "s3://bucket/x",
        "hdfs://name:8020/x": "hdfs://name:8020/x",
        "wasbs://box@store.blob.core.windows.net/x": "abfss://box@store.dfs.core.windows.net/x",
    }
    assert {a: token_files.arrow_address(a) for a in addresses} == addresses
