"""Credentials left in documents, told from what only looks like them.

Every long string of letters and digits is a candidate, and so is every value that is assigned
to a secret's name, whatever its length and characters. Most are harmless: checksums,
identifiers, file names. A random forest, trained on findings that people have labelled,
weighs a candidate's length, how often it changes between kinds of characters, how much of
it is made of dictionary words, the document's path, and the words around it. Search and
scoring run on SQL functions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.rows import col

LEAST = 16
CANDIDATE = rf"^(?=[A-Za-z+/_.-]*[0-9])(?=[0-9+/_.-]*[A-Za-z])[A-Za-z0-9+/_.-]{{{LEAST},}}$"
# Words of code and prose that harmless identifiers are made of.
DICTIONARY = ("about account address admin after array author backup build cache change class client cloud code color config copy "
              "count create data date debug default delete demo detail device document download dummy east email error event "
              "example fake field file final first form from group header history home host http image import index info input "
              "install item label language last layer left level library light line link list local login main manager member "
              "message method model module month name network number object option order other output owner package page "
              "parent part path person photo place placeholder plugin point post price print process product profile project "
              "public query read record release report request response result right sample script search section select "
              "server service session setting simple size source start state static status store string style support system "
              "table target task template test text that this time title type update upload user value version video view "
              "week west width window with word work world xxxx year your")
SECRET_WORDS = r"(?i)(pass(word|wd|phrase)?|pwd|secret|token|api[_.-]?key|auth|credential|bearer|private[_.-]?key|access[_.-]?key)"
# A value after a secret's name and = or :, in quotes or up to the next space or parameter of a URL.
ASSIGNED = (rf"""[:=](?<={SECRET_WORDS}[A-Za-z0-9_.-]{{0,40}}["'\]]{{0,2}}[ \t]{{0,8}}[:=])[=>]?[ \t]*+"""
            r"""(?:"[^"\n]++"|'[^'\n]++'|["']?[^\s"'&]++(?:&(?![A-Za-z0-9_]{1,40}=)[^\s"'&]*+){0,100})""")
HARMLESS_WORDS = r"(?i)(commit|sha\d*|md5|checksum|digest|hash|etag|uuid|guid|revision|integrity|version|build|example|sample)"
HARMLESS_PATHS = r"(?i)(test|mock|fixture|example|sample|docs?/|\.lock|\.sum|\.min\.js|\.svg|\.map$)"
FEATURES = ["length", "transitions", "words", "digits", "capitals", "harmless_path", "secret_before", "harmless_before", "harmless_after"]
# Labelled findings that a forest is trained on, at most.
TRAIN_ROWS = 20_000


def _assigned(part: Column) -> Column:
    """The value without = or :, and without the quotes or closing punctuation around it."""
    value = F.regexp_replace(part, r"^[:=][=>]?[ \t]*+", "")
    mark = F.substring(value, 1, 1)
    quoted = mark.isin('"', "'") & (F.length(value) > 2) & value.endswith(mark)
    bare = F.when(mark.isin('"', "'"), F.substring(value, 2, 1 << 30)).otherwise(value)
    short = F.rtrim(bare, F.lit(",;.)]}"))
    return F.when(quoted, F.substring(value, F.lit(2), F.length(value) - 2)).when(short != "", short).otherwise(F.substring(bare, 1, 1))


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = "source") -> DataFrame:
    """One row per candidate: the id, ``at`` (its place among the text's words, from 0),
    ``candidate``, ``path``, and the words around it, ``before`` (two) and ``after``. Null
    texts have none; every row is searched, rows with null or repeated ids too."""
    # Only assigned values begin with : or =.
    parts = F.regexp_extract_all("text", F.lit(rf"{ASSIGNED}|[A-Za-z0-9+/_.-]++"), F.lit(0))
    words = F.transform("parts", lambda w: F.when(w.rlike("^[:=]"), _assigned(w)).otherwise(w))
    found = F.filter(F.transform("parts", lambda w, i: F.when(w.rlike("^[:=]") | w.rlike(CANDIDATE), F.struct(
        i.alias("at"), F.get("words", i).alias("candidate"),
        F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1)).alias("before"),
        F.coalesce(F.get("words", i + 1), F.lit("")).alias("after")))), lambda x: x.isNotNull())
    path = col(path_col).cast("string") if path_col else F.lit(None).cast("string")
    return (docs.select(col(id_col).alias("id"), col(text_col).alias("text"), path.alias("path"))
            # Most texts have neither and are done here.
            .where(F.col("text").rlike(rf"[A-Za-z0-9+/_.-]{{{LEAST},}}") | F.col("text").rlike(ASSIGNED))
            .select("id", "path", parts.alias("parts")).select("id", "path", "parts", words.alias("words")).select("id", "path", F.explode(found).alias("found"))
            .select(F.col("id").alias(id_col), "found.*", "path"))


def with_features(findings: DataFrame) -> DataFrame:
    """Add the forest's inputs to rows of candidate, path, before and after; nulls count as empty."""
    text = F.coalesce("candidate", F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))

    def has(column: str, pattern: str) -> Column:
        return F.coalesce(F.col(column).rlike(pattern), F.lit(False)).cast("double")

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / size
    unknown = F.regexp_replace(F.lower(text), "|".join(sorted(DICTIONARY.split(), key=len, reverse=True)), "")
    return findings.withColumns({
        "length": F.length(text).cast("double"),
        "transitions": share("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]|(?<=[^A-Za-z0-9])[A-Za-z0-9]"),
        "words": 1 - F.length(unknown) / size, "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "harmless_path": has("path", HARMLESS_PATHS),
        "secret_before": has("before", SECRET_WORDS), "harmless_before": has("before", HARMLESS_WORDS),
        "harmless_after": has("after", HARMLESS_WORDS)})


def train(labelled: DataFrame, label_col: str = "secret", max_rows: int = TRAIN_ROWS, trees: int = 20, depth: int = 6
          ) -> PipelineModel | None:
    """A forest from findings (candidate, path, before, after) labelled true or false: at
    most ``max_rows`` of them, half of each label, the first by hash. None if they don't hold both labels."""
    rows = labelled.select("candidate", "path", "before", "after", col(label_col).cast("double").alias("label"))
    true, false = (rows.where(F.col("label") == k).orderBy(F.xxhash64("candidate", "before", "after", "path")).limit(max_rows // 2)
                   for k in (1, 0))
    rows = with_features(true.unionByName(false)).select("label", *FEATURES).cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featuresCol="inputs")
        return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="inputs"), forest]).fit(rows)
    finally:
        rows.unpersist()


def classify(findings: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``secret`` (score of 0.5 or more) to findings. Without a
    model all are kept, with a null score."""
    names = findings.columns
    if model is None:
        return findings.withColumns({"score": F.lit(None).cast("double"), "secret": F.lit(True)})
    score = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(with_features(findings)).select(*[col(c) for c in names], score.alias("score"),
                                                           (score >= 0.5).alias("secret"))
