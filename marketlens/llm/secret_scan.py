"""Find secrets in texts, with a random forest that removes false positives.

A pattern proposes every long unbroken string, and shorter or punctuated ones
that are assigned to the name of a credential.  The forest judges it by its
length, the changes between letters and digits, how much of it is made of common
word parts, whether it looks like a path, and the words beside it.  It learns
from labelled findings.  Everything is built from SQL functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.stored import stored

#: Labelled findings of each class used for training, at most.
MAX_LABELLED = 20_000

CREDENTIAL_WORDS = "token|secret|password|passwd|pwd|api_?key|access_?key|private_?key|credential|auth"
#: What stands between the name of a credential and its value.
_ASSIGNED = rf"(?:{CREDENTIAL_WORDS})[A-Za-z0-9_]{{0,12}}[\"']?\s{{0,3}}(?::=|=>|[:=])\s{{0,3}}"
#: Quoted values end at their quote, others at white space or a sign that ends a value in code, urls and lists.
CANDIDATE = (
    rf"(?<=[\"'])(?<=(?i:{_ASSIGNED})[\"'])[^\s\"']{{4,}}(?=[\"'])"
    rf"|(?<=[:=>\s])(?<=(?i:{_ASSIGNED}))[^\s\"'<>,;&(){{}}\[\]]{{4,}}"
    r"|(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{16,}(?:={1,2}(?![A-Za-z0-9_/+=-]))?"
)
CHECKSUM_WORDS = "sha1|sha256|md5|checksum|digest|commit|revision|uuid|integrity"
#: Frequent letter groups of several languages; random strings seldom contain them.
WORD_PARTS = "the|and|ing|ion|ent|tio|ere|her|ate|ver|ter|hat|ers|est|que|ado|ien|los|con|der|die|und|ein|sch|ich|cht|ung|gen|les|des|ment|eau|our|one|ou|th|er|on|an|re|ti|es|or|en|st|nd"

FEATURES = {
    "length": "least(length(secret), 200)",
    "digits": "length(regexp_replace(secret, '[^0-9]', '')) / length(secret)",
    "capitals": "length(regexp_replace(secret, '[^A-Z]', '')) / length(secret)",
    "changes": "(regexp_count(secret, '[0-9]+') + regexp_count(secret, '[A-Za-z]+')) / length(secret)",
    "case_changes": "regexp_count(secret, '[a-z][A-Z]') / length(secret)",
    "distinct": "size(array_distinct(split(secret, ''))) / least(length(secret), 64)",
    "word_parts": f"1 - length(regexp_replace(lower(secret), '{WORD_PARTS}', '')) / length(secret)",
    "slashes": "length(regexp_replace(secret, '[^/]', '')) / length(secret)",
    "in_url": "cast(before rlike '://[^ ]*$' as int)",
    "credential_word": f"cast(lower(before) rlike '{CREDENTIAL_WORDS}' as int)",
    "checksum_word": f"cast(lower(before) rlike '{CHECKSUM_WORDS}' as int)",
    "assigned": "cast(before rlike '[:=] *[\"\\']?$' as int)",
    "quoted": "cast(before rlike '[\"\\']$' and after rlike '^[\"\\']' as int)",
}


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every long string with what stands around it: ``doc_id, number, secret, before, after``.

    ``number`` counts the candidates of a text from 0.  NULL and empty texts have none.
    """
    found = docs.select(
        "doc_id",
        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("secrets"),
        F.split("text", CANDIDATE, -1).alias("gaps"),
    ).filter(F.size("secrets") > 0)
    # Five candidates and the gaps between them are longer than what is kept of the text before.
    piece = lambda name, i: F.coalesce(F.get(name, i), F.lit(""))
    text = lambda i, steps: F.concat(*(piece(name, i + k) for k in steps for name in ("gaps", "secrets")))
    around = F.transform(
        "secrets",
        lambda secret, i: F.struct(
            i.alias("number"),
            secret.alias("secret"),
            F.right(F.concat(text(i, range(-5, 0)), piece("gaps", i)), F.lit(40)).alias("before"),
            F.left(text(i, range(1, 4)), F.lit(10)).alias("after"),
        ),
    )
    return found.select("doc_id", F.explode(around).alias("c")).select("doc_id", "c.*")


def _with_features(findings: DataFrame) -> DataFrame:
    measured = findings.withColumns({f"_{name}": F.expr(e).cast("double") for name, e in FEATURES.items()})
    columns = [f"_{name}" for name in FEATURES]
    return VectorAssembler(inputCols=columns, outputCol="_features", handleInvalid="keep").transform(measured).drop(*columns)


def label_by_context(findings: DataFrame) -> DataFrame:
    """Label the findings whose surroundings settle the matter; the others are left out.

    1: a mix of letters and digits that is assigned to a credential.  0: only
    letters, only digits, or part of a url, with no credential word before it, or
    an unquoted plain word after one, as in prose.
    """
    mixed = F.col("secret").rlike("[0-9]") & F.col("secret").rlike("[A-Za-z]")
    named = F.lower("before").rlike(CREDENTIAL_WORDS)
    assigned = F.lower("before").rlike(f"{_ASSIGNED}[\"']?$")
    word = F.col("secret").rlike("^[A-Z]?[a-z]+[.!?]?$") & ~F.col("before").rlike("[\"']$")
    harmless = (~named & (~mixed | F.col("before").rlike("://[^ ]*$"))) | word
    label = F.when(mixed & assigned, 1.0).when(harmless, 0.0)
    return findings.withColumn("label", label).filter("label is not null")


def judge_findings(findings: DataFrame, labelled: DataFrame, trees: int = 30, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Add ``score``, the forest's probability that a finding is a secret.

    ``labelled`` has the columns of ``findings`` and ``label`` (0 or 1).  About
    ``max_labelled`` of each class train the forest, chosen by hash.  With labels of
    one class only, that class is the answer; without labels, every finding scores 1.
    """
    sizes = {row["label"]: row["n"] for row in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return findings.withColumn("score", F.lit(float(next(iter(sizes), 1.0))))
    place = F.pmod(F.xxhash64("doc_id", "number", "secret"), F.lit(1_000_000))
    share = F.when(F.col("label") == 1, max_labelled / sizes[1.0]).otherwise(max_labelled / sizes[0.0])
    sample = stored(_with_features(labelled.filter(place < share * 1_000_000)).select("_features", "label"), "labelled-findings")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=trees, maxDepth=6, seed=1).fit(sample)
    judged = forest.transform(_with_features(findings))
    return judged.select(*findings.columns, vector_to_array("probability")[1].alias("score"))


def scan(docs: DataFrame, labelled: DataFrame | None = None, least_score: float = 0.5) -> DataFrame:
    """The secrets in ``docs``: ``doc_id, number, secret, before, after, score``.

    Without ``labelled`` findings, those that their surroundings settle train the forest.
    """
    findings = stored(find_candidates(docs), "secret-candidates")
    judged = judge_findings(findings, label_by_context(findings) if labelled is None else labelled)
    return judged.filter(F.col("score") >= least_score)
