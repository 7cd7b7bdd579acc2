"""A forest trained from reviewed findings, on findings it has not seen (all texts and credentials are made up)."""

from __future__ import annotations

import random

from dropledger.llm import secrets

KINDS = (
    # text, where it was found, is it a secret
    ('password = "{mixed}"', "app/settings", True),
    ("login with {mixed} as before", "app/notes", True),
    ('password = "{mixed}"', "tests/fixtures", False),
    ("commit {digest} fixed it", "app/notes", False),
    ('token: "{digest}" # sha of the commit', "app/settings", False),
    ("order {number} was paid", "app/notes", False),
)


def made_up(count):
    choose = random.Random(3)
    pick = lambda letters, size: "".join(choose.choice(letters) for _ in range(size))
    for i in range(count):
        text, path, secret = KINDS[i % len(KINDS)]
        values = {"mixed": pick("abcXYZ", 12) + "7" + pick("kLmNpQ4", 11), "digest": "0" + pick("0123456789abcdef", 39), "number": pick("123456789", 16)}
        name = text.split("{")[1].split("}")[0]
        yield i, text.format(**values), path, values[name], secret


def test_reviews_teach_more_than_the_fixed_rule(spark):
    rows = list(made_up(600))
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, source string")
    reviews = spark.createDataFrame([(r[0], r[3], r[4]) for r in rows], "doc_id long, value string, is_secret boolean")
    learned = secrets.reviewed_findings(docs, reviews.where("doc_id < 300"))
    assert learned.count() == 300
    unseen = docs.where("doc_id >= 300")

    def right(forest):
        found = {(r.doc_id, f.value): f.is_secret for r in secrets.find_secrets(unseen, forest).collect() for f in r.findings}
        return sum(found[r[0], r[3]] == r[4] for r in rows[300:]) / 300

    by_rule = right("if(c.assigned = 1 and c.covered < 0.5, 1D, 0D)")
    assert right(secrets.fit_forest(learned)) > 0.98 > 0.6 > by_rule


def test_reviews_of_nothing_found_are_left_out(spark):
    docs = spark.createDataFrame([(1, "password=abcXYZ123456", None), (2, None, "a"), (None, "password=abcXYZ123456", "a")], "doc_id long, text string, source string")
    reviews = spark.createDataFrame([(1, "abcXYZ123456", True), (1, "abcXYZ123456", None), (1, "other", True), (2, "x", False), (None, "abcXYZ123456", True)], "doc_id long, value string, is_secret boolean")
    assert [r.label for r in secrets.reviewed_findings(docs, reviews).collect()] == [1.0]
    assert secrets.reviewed_findings(docs, reviews.limit(0)).count() == 0
