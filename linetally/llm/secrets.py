"""Secrets in documents, told from look-alikes by a random forest.

Keys, tokens and passwords look like checksums, ids and placeholders, and often
stand in the same places.  So a text is searched for everything that could be a
secret: whole key blocks, words of letters and digits, passwords in addresses, and
values assigned to a word like ``password``.

A random forest then removes the false positives.  It learns from findings that
reviewers have judged, each within its passage.  It looks at a candidate's length,
at the transitions between its characters, at how much of it frequent words cover,
at how it begins, at the path, and at the words just before it.  Everything else that
could be a secret in a judged passage is an example of a harmless one.

Everything runs as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.frames import bounded_sample, read_table

# Words whose value is a candidate even if it has no digit.
SECRET_WORDS = "token secret key apikey password passwd pwd pass passphrase passwort contraseña auth bearer credential credentials private access"
# Parts of paths that hold examples and generated files.
HARMLESS_PATHS = "test tests example examples sample samples fixture fixtures docs lock vendor node_modules"
# Reviewed passages that the forest learns from, at most.
PASSAGES = 20_000

# Characters that end a word of a key or password, besides a full stop before a space and an ``&`` before the next parameter.
_ENDS = r"""\s"'`<>(){}\[\],;:=@?|"""
_WORD = rf"""(?:[^{_ENDS}&.]|\.(?=[A-Za-z0-9_*.-])|&(?![A-Za-z0-9_.-]*=))"""
# An equals sign with a value behind it ends a name.  Otherwise it is part of a key in base 64.
_PADDING = r"""(?:={1,2}+(?!["']?[A-Za-z0-9_+/$<*=-]))?+"""
KEY_BLOCK = r"-----BEGIN [A-Z0-9 ]++-----[^-]*+(?:-[^-]++)*+-----END [A-Z0-9 ]++-----"
IN_ADDRESS = rf"(?<=:)(?<=://[^\s:/@]{{1,60}}:){_WORD}{{3,}}+(?=@)"
# The first look behind is cheap and rules out most places.
ASSIGNED = (
    rf"""(?<=[=:>][ \t"']{{0,3}})(?<![^\s"'=:>])(?<=(?:^|[^A-Za-z0-9])(?i:{"|".join(SECRET_WORDS.split())})"""
    rf"""["']?[ \t]{{0,3}}(?:=|:|:=|=>)[ \t]{{0,2}}["']?){_WORD}{{6,}}+{_PADDING}"""
)
# A letter and a digit have to be among the first hundred characters.  Names before a sign are no candidates.
LONG_WORD = (
    rf"(?<![^{_ENDS}&])(?=[^{_ENDS}0-9]{{0,100}}+[0-9])(?=[^{_ENDS}A-Za-z]{{0,100}}+[A-Za-z])"
    rf"""{_WORD}{{8,}}+{_PADDING}(?!["']?[ \t]{{0,3}}[=:])"""
)
CANDIDATE = f"{KEY_BLOCK}|{IN_ADDRESS}|{ASSIGNED}|{LONG_WORD}"

FEATURES = [
    "length", "class_changes", "repeats", "digit_share", "upper_share", "symbol_share", "hex_only", "distinct_share",
    "dictionary_share", "harmless_path", "secret_word", "assigned", "in_address", "private_block",
]


def frequent_words(docs: DataFrame, text_col: str = "text", words: int = 200) -> list[str]:
    """The corpus's most frequent words of four to eight letters, in lower case; each occurs ten times or more."""
    found = F.explode(F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(r"\b[a-z]{4,8}\b"), F.lit(0)))
    counts = docs.select(found.alias("word")).groupBy("word").count().filter("count >= 10")
    return [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(words).collect()]


def _any_of(words: str) -> str:
    return r"(?i)(?:^|[^a-z0-9])(?:" + "|".join(words.split()) + r")(?:$|[^a-z0-9])"


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """``findings`` (``candidate``, ``before``, ``path``) with the forest's inputs: doubles, and ``words``.

    ``words`` are the last words before the candidate, and how it begins.
    """
    c, before = F.col("candidate"), F.col("before")
    size = F.length(c)

    def share(pattern: str) -> Column:
        return F.regexp_count(c, F.lit(pattern)) / size

    covered = F.regexp_replace(F.lower(c), "|".join(sorted(dictionary, key=len, reverse=True)) or r"\z", "")
    values = {
        "length": size,
        "class_changes": share(r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"),
        "repeats": share(r"(.)(?=\1)"),
        "digit_share": share("[0-9]"),
        "upper_share": share("[A-Z]"),
        "symbol_share": share("[^A-Za-z0-9]"),
        "hex_only": c.rlike("^(?:[0-9a-f-]+|[0-9A-F-]+)$"),
        "distinct_share": F.size(F.array_distinct(F.split(c, ""))) / F.least(size, F.lit(36)),
        "dictionary_share": 1 - F.length(covered) / size,
        "harmless_path": F.coalesce(F.col("path"), F.lit("")).rlike(_any_of(HARMLESS_PATHS)),
        "secret_word": before.rlike(_any_of(SECRET_WORDS)),
        "assigned": before.rlike(r"""=[ \t]*["']?$|[:>][ \t]*["']?$"""),
        "in_address": before.rlike(r"://[^\s/@]*:$"),
        "private_block": c.startswith("-----BEGIN") & c.rlike("^[^\n]{0,40}PRIVATE"),
    }
    near = F.slice(F.reverse(F.regexp_extract_all(F.lower(before), F.lit(r"\p{L}+|[0-9]+"), F.lit(0))), 1, 4)
    begins = F.array(*[F.concat(F.lit("^"), F.left(c, F.lit(n))) for n in (3, 4)])
    return findings.withColumns({name: value.cast("double") for name, value in values.items()}).withColumn("words", F.concat(near, begins))


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = "source") -> DataFrame:
    """``(id, path, start, candidate, before)``: everything in the texts that could be a secret.

    ``start`` counts code points from 0, and ``before`` holds the up to 60
    characters that lead to the candidate on its line.  Null and empty texts have no candidates.
    """
    path = F.col(path_col).cast("string") if path_col else F.lit(None).cast("string")
    found = docs.select(F.col(id_col).alias("id"), path.alias("path"), F.col(text_col).alias("text")).filter(F.col("text").rlike(CANDIDATE))
    pairs = F.arrays_zip(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("candidate"), F.split("text", CANDIDATE).alias("gap"))
    each = found.withColumn("row", F.monotonically_increasing_id()).select("id", "path", "row", F.posexplode(pairs).alias("n", "pair"))
    # The text behind the last candidate is a gap too, and leads to none.
    each = each.filter(F.col("pair.candidate").isNotNull()).select(
        "id", "path", "row", "n", "pair.candidate", F.length("pair.gap").alias("skipped"),
        F.regexp_extract(F.right("pair.gap", F.lit(60)), r"([^\n]*)\z", 1).alias("before"),
    )
    upto = Window.partitionBy("row").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.sum(F.col("skipped") + F.length("candidate")).over(upto) - F.length("candidate")
    return each.select("id", "path", start.cast("long").alias("start"), "candidate", "before")


def judged_passages(lines: DataFrame) -> DataFrame:
    """``(passage, finding, is_secret)`` from lines of ``verdict<TAB>finding<TAB>passage``.

    Verdicts other than ``secret`` and ``harmless`` teach nothing, nor do lines
    without a passage that holds the finding.  Of verdicts that disagree, the
    more frequent one counts, and a tie leaves the finding out.
    """
    fields = lines.select(F.split("value", "\t", 3).alias("f")).filter("size(f) = 3 and f[0] in ('secret', 'harmless') and f[1] != ''")
    # Line ends are written as a backslash and an n.
    text = [F.replace(F.get("f", i), F.lit("\\n"), F.lit("\n")).alias(name) for i, name in ((2, "passage"), (1, "finding"))]
    votes = fields.select(*text, F.when(F.get("f", F.lit(0)) == "secret", 1).otherwise(-1).alias("vote")).filter(F.contains("passage", "finding"))
    verdicts = votes.groupBy("passage", "finding").agg(F.sum("vote").alias("votes")).filter("votes != 0")
    return verdicts.select("passage", "finding", (F.col("votes") > 0).alias("is_secret"))


def train(judged: DataFrame, dictionary: list[str], trees: int = 80, seed: int = 0) -> PipelineModel:
    """A random forest for the candidates in judged passages; at most ``PASSAGES`` of them are used."""
    passages = bounded_sample(judged, PASSAGES, "passage").select("passage", F.struct("finding", "is_secret").alias("judged"))
    found = candidates(passages, "judged", "passage", None)
    label = (F.col("id.is_secret") & (F.col("candidate") == F.col("id.finding"))).cast("double")
    words = CountVectorizer(inputCol="words", outputCol="word_counts", vocabSize=150, minDF=5, binary=True)
    inputs = VectorAssembler(inputCols=[*FEATURES, "word_counts"], outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=12, seed=seed, featureSubsetStrategy="0.3", featuresCol="features", labelCol="label")
    return Pipeline(stages=[words, inputs, forest]).fit(with_features(found, dictionary).withColumn("label", label))


def find_secrets(
    docs: DataFrame, judged: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = "source", threshold: float = 0.5
) -> DataFrame:
    """``(id, start, length, candidate, before, score, is_secret)`` for everything in ``docs`` that could be a secret.

    ``judged`` is what ``judged_passages`` returns.  Repeated rows of ``docs``
    give repeated findings.  Without any judged passage there is nothing to learn
    from, which is an error.
    """
    dictionary = frequent_words(docs, text_col)
    model = train(judged, dictionary)
    scored = model.transform(with_features(candidates(docs, id_col, text_col, path_col), dictionary))
    score = vector_to_array("probability")[1]
    return scored.select(
        F.col("id").alias(id_col), "start", F.length("candidate").cast("long").alias("length"), "candidate", "before",
        score.alias("score"), (score > threshold).alias("is_secret"),
    )


def documents_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, start, length)``: the places where documents give a secret away, without the secrets themselves."""
    judged = judged_passages(read_table(spark, tables_dir, "finding_lines"))
    return find_secrets(read_table(spark, tables_dir, "documents"), judged).filter("is_secret").select("doc_id", "start", "length")
