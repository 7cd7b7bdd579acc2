"""Find credentials in texts and drop false alarms with a random forest.

A pattern proposes candidates: values assigned to a credential's name, and long runs of
letters, digits and key characters with a digit in them. Private keys, bearer tokens,
JWTs, passwords in URLs and keys in an issuer's format are secrets by their form or
surroundings. For all others a random forest trained from
labelled findings tells secrets from identifiers, numbers and placeholders by the
candidate's length, how often neighbouring characters change their class, how much of it
dictionary words cover, the path it was found in and the words around it.

The trained forest is turned into a SQL expression, so documents are scanned in one pass
of built-in functions, without a shuffle, whatever their size.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropledger.session import materialize

# Names that secrets are assigned to, and the assignment with an opening quote.
ASSIGNED = r"(?i:passw(?:or)?d|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credential)[\"']?\s{0,3}[:=]\s{0,3}[\"']?(?:(?i:bearer)\s{1,3})?"
# Formats that issuers give their keys; a match is a secret whatever stands around it.
ISSUED = r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z2-7]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[\w-]{35}|sk_live_[A-Za-z0-9]{20,})(?![A-Za-z0-9])"
# Surroundings that tell a secret by themselves, each with what the secret looks like there:
# a private key's block, cut off or not; a bearer token; user and password in a URL; a JWT.
# A bearer token has a digit or a capital after a small letter, which words lack.
TOKEN = r"(?=[\w.~+/=-]*?(?:[0-9]|[a-z][A-Z]))[\w.~+/=-]{16,}"
PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
BEARER = r"\b(?i:bearer)\s{1,3}[\"']?"
SCHEME = r"(?<![\w+.-])[A-Za-z][\w+.-]{1,30}://"
PARAMETER = r"(?<![\w+/=-])(?:[\w-]{1,40}=)?(?=eyJ[\w-]{8,}\.)"
TELLING = (
    (PRIVATE_KEY, r"(?:(?:[^-]*+-(?!----)){0,16}+[^-]++(?=-----END)|(?:(?:\s|\\[nr])*+[\w+/=]{16,}+)++)"),
    (BEARER, TOKEN),
    (SCHEME, r"[^\s/:@\"'<>]*:[^\s/@\"'<>]+(?=@)"),
    (PARAMETER, r"eyJ[\w-]{8,}(?:\.[\w-]*){2,4}"),
)
CANDIDATE = rf"{ASSIGNED}(?!-----BEGIN)[^\s\"',;]{{6,}}|(?<![\w+/=-])(?=[A-Za-z_+/=-]*[0-9])[\w+/=-]{{16,}}"
TOLD = "|".join([*(before + value for before, value in TELLING), ISSUED])
# Every match of TOLD holds one of these, or a URL and an @; few texts do, and only they are searched for it.
HINTS = "PRIVATE KEY eyJ AKIA ASIA ghp_ gho_ ghu_ ghs_ ghr_ xox AIza sk_live_".split()
BEFORE = "^(?:" + "|".join([ASSIGNED, *(before for before, _ in TELLING)]) + ")"
CERTAIN = rf"{ISSUED}|^{PRIVATE_KEY}|^{BEARER}{TOKEN}|^{SCHEME}|://[^\s/:@]*:[^\s/@]+@|eyJ[\w-]{{8,}}\.[\w-]*\."
# Words of placeholders and of everyday identifiers.
DICTIONARY = (
    "account admin change changeme code commit customer data date default demo dummy example file foo green hello "
    "here house image index insert invoice item key local login mail message model name number order page password path "
    "place query replace sample secret server string table test text this time token user value version welcome word your"
).split()
CONTEXT = 40
FEATURES = ("length", "transitions", "digits", "covered", "test_path", "assigned", "identifier_near", "quoted")
MASK = "[secret]"


def candidates(text: str = "text", path: str = "source") -> Column:
    """An array with one element for every different candidate of a text, with its features.

    Context is that of the candidate's first occurrence.
    """
    known = "|".join(sorted(set(DICTIONARY), key=lambda w: (-len(w), w)))

    def located(match: Column) -> Column:
        value = F.regexp_replace(match, BEFORE, "")
        return F.struct(value.alias("value"), F.position(match, F.col(text)).alias("at"), match.alias("match"))

    def described(found: Column) -> Column:
        value, at = found["value"], found["at"]
        before = F.substring(F.col(text), F.greatest(at - CONTEXT, F.lit(1)), F.least(at - 1, F.lit(CONTEXT)))
        after = F.substring(F.col(text), at + F.length(found["match"]), F.lit(CONTEXT))
        size = F.greatest(F.length(value), F.lit(1))
        number = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
        return F.struct(
            value.alias("value"),
            found["match"].alias("match"),
            (at + F.length(found["match"]) - F.length(value)).alias("start"),
            F.length(value).cast("double").alias("length"),
            (F.regexp_count(value, F.lit(r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])")) / size).alias("transitions"),
            (F.regexp_count(value, F.lit("[0-9]")) / size).alias("digits"),
            (1 - F.length(F.regexp_replace(F.lower(value), known, "")) / size).alias("covered"),
            number(F.col(path).rlike(r"(?i)test|example|sample|fixture|docs?\b")).alias("test_path"),
            number(found["match"].rlike(f"^{ASSIGNED}")).alias("assigned"),
            number(F.concat_ws(" ", before, after).rlike(r"(?i)\b(sha|md5|hash|commit|uuid|isbn|order|invoice|phone|card)\b")).alias("identifier_near"),
            number(F.concat(F.lit(" "), before, F.substring(found["match"], 1, 1)).rlike("[\"'`]$") | found["match"].rlike("[\"']")).alias("quoted"),
            F.coalesce(found["match"].rlike(CERTAIN), F.lit(False)).alias("certain"),
        )

    hinted = (F.contains(F.col(text), F.lit("://")) & F.contains(F.col(text), F.lit("@"))) | F.contains(F.lower(text), F.lit("bearer"))
    for hint in HINTS:
        hinted = hinted | F.contains(F.col(text), F.lit(hint))
    search = lambda pattern: F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))
    matches = F.array_distinct(F.when(hinted, search(f"{TOLD}|{CANDIDATE}")).otherwise(search(CANDIDATE)))
    return F.coalesce(F.transform(F.transform(matches, located), described), F.array())


def issuer_findings(docs: DataFrame, text: str = "text", path: str = "source", most: int = 20_000) -> DataFrame:
    """Labelled findings where no reviewed ones exist: features and ``label`` of ``most`` candidates at most.

    A candidate that its form or surroundings tell to be a secret, or assigned to a
    credential's name and not covered by dictionary words, is labelled a secret; all
    others are false alarms.
    """
    found = docs.select(F.explode(candidates(text, path)).alias("c")).select("c.*")
    secret = F.col("certain") | ((F.col("assigned") == 1) & (F.col("covered") < 0.5))
    return found.withColumn("label", secret.cast("double")).select(*FEATURES, "label", "value").orderBy(F.xxhash64("value"), *FEATURES).limit(most).drop("value")


def reviewed_findings(docs: DataFrame, reviews: DataFrame, text: str = "text", path: str = "source", key: str = "doc_id") -> DataFrame:
    """Labelled findings from people's reviews: features and ``label`` of every reviewed candidate.

    ``reviews`` holds a document's key, the ``value`` found there and whether it
    ``is_secret``. Reviews without a verdict, and of values that are no candidates of their
    document, are left out; a finding reviewed more than once counts each time.
    """
    verdicts = reviews.select(F.col(key).alias("_doc"), F.col("value").alias("_value"), F.col("is_secret").cast("double").alias("label")).where("label is not null")
    rows = docs.select(F.col(key).alias("_doc"), F.col(text).alias("_text"), F.col(path).alias("_path"))
    found = rows.join(verdicts.select("_doc"), "_doc", "left_semi").select("_doc", F.explode(candidates("_text", "_path")).alias("c"))
    found = found.select("_doc", F.col("c.value").alias("_value"), *[f"c.{name}" for name in FEATURES])
    return found.join(verdicts, ["_doc", "_value"]).select(*FEATURES, "label")


def fit_forest(findings: DataFrame, trees: int = 20, depth: int = 5, seed: int = 7) -> str:
    """Train on findings (the columns FEATURES and ``label`` 0 or 1) and return the forest as SQL.

    The expression gives the share of trees that call the element ``c`` a secret. With
    findings of one kind only it is that kind; without any, every candidate is a secret.
    """
    findings = materialize(findings)
    labels = [r["label"] for r in findings.select("label").distinct().collect()]
    if len(labels) < 2:
        return repr(float(labels[0] if labels else 1))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(findings)
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(rows.select("features", "label"))

    def branch(node) -> str:
        if node.subtreeDepth() == 0:
            return repr(float(node.prediction()))
        split = node.split()
        return f"CASE WHEN c.{FEATURES[split.featureIndex()]} <= {split.threshold()!r}D THEN {branch(node.leftChild())} ELSE {branch(node.rightChild())} END"

    votes = [branch(tree._call_java("rootNode")) for tree in model.trees]
    return f"({' + '.join(votes)}) / {len(votes)}"


def find_secrets(docs: DataFrame, forest: str, text: str = "text", path: str = "source") -> DataFrame:
    """Add ``findings``: an array of ``value``, ``match``, ``start``, ``score`` and ``is_secret`` per candidate.

    ``match`` is the value with what it is assigned to or what announces it.

    The forest has no say in candidates that are certain; their score is 1.
    ``start`` is the place of the value's first character, from 1, where the match first
    occurs. Null and empty texts have none. A column already named so is replaced.
    """
    docs = docs.drop("findings", "_candidates").withColumn("_candidates", candidates(text, path))
    scored = F.expr(f"transform(_candidates, c -> named_struct('value', c.value, 'match', c.match, 'start', c.start, 'score', if(c.certain, 1D, cast({forest} as double))))")
    docs = docs.withColumn("findings", scored).drop("_candidates")
    judged = lambda c: F.struct(c["value"].alias("value"), c["match"].alias("match"), c["start"].alias("start"), c["score"].alias("score"), (c["score"] >= 0.5).alias("is_secret"))
    return docs.withColumn("findings", F.transform("findings", judged))


def mask_secrets(found: DataFrame, text: str = "text", characters: str = "n_chars") -> DataFrame:
    """Replace the value in every match that ``find_secrets`` calls a secret, and drop ``findings``.

    The same characters elsewhere in the text stay. Longer matches come first, since they
    may hold shorter ones.

    ``n_chars``, where there is such a column, follows the change. Other texts stay as they are.
    """
    secrets = F.filter("findings", lambda c: c["is_secret"] & (F.length(c["value"]) > 0))
    by_length = F.sort_array(F.transform(secrets, lambda c: F.struct(F.length(c["match"]).alias("length"), c["match"].alias("match"), c["value"].alias("value"))), asc=False)
    before = lambda c: F.substring(c["match"], F.lit(1), F.length(c["match"]) - F.length(c["value"]))
    masked = F.aggregate(by_length, F.col(text), lambda t, c: F.replace(t, c["match"], F.concat(before(c), F.lit(MASK))))
    out = found.withColumn("_masked", F.size(secrets) > 0).withColumn(text, masked)
    if characters in found.columns:
        length = F.when(F.col("_masked"), F.length(text)).otherwise(F.col(characters)).cast(found.schema[characters].dataType)
        out = out.withColumn(characters, length)
    return out.drop("findings", "_masked")
