"""Secrets in texts: long unbroken strings and values of secret names, told from harmless ones by a random forest."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpoint.llm.secret_examples import labelled_examples
from parcelpoint.llm.tables import maybe_among, stored, texts

#: What may be a secret under any name or none: 16 or more characters that keys and passwords are written in.
CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}"
#: Published formats that are secrets wherever they occur, and names that a secret is assigned to.
KEY_FORMATS = r"^(AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9\-]{10,}|AIza[A-Za-z0-9_\-]{35})$"
SECRET_NAMES = r"(?i:passw|pwd|secret(?!ar)|token(?!i[sz])|api.?key|credential|auth(?!or(?!i[sz])))"
#: A secret name and what assigns to it, as in `db_password = `, `"token": ` or `secret: str = `; then the start of a value.
ASSIGNED = SECRET_NAMES + r"""[\w\-]{0,40}\\?["'`]?\]?[ \t]*(?::[ \t]?\w{1,20}[ \t]?=|:=|=>|={1,3}|:)[ \t]*"""
VALUE_START = r"""(?:\\?["'`](?=[^"'`\n])|(?=[^\s"'`=>\\])(?!(?i:none|null|nil|true|false|undefined)\b|\w+[ \t]=[ \t]))"""
#: Short values and plain words or numbers are hidden only where they are assigned, as they also occur by chance.
COMMON = r"^(.{1,7}|[\p{L}\-]{1,15}|[0-9.\-]{1,15})$"

#: Words and fillers that values standing in for a secret are made of, and how code that fetches a secret starts.
STAND_IN_WORDS = (
    r"(?i:change|replace|insert|enter|your|example|sample|dummy|test|placeholder|default|redacted|hidden|todo|password|passwd"
    r"|secret|token|api|key|string|with|here|set|my|me|it|x{3,}|\*{3,}|\.{3,}|[\s_\-]+)"
)
CODE = r"^(?:[<{\[(%$]|\w+(?:\.\w+)*[(\[]|[a-z]\w*(?:\.[A-Za-z_]\w*)+$)"

FEATURES = [
    "length", "digits", "capitals", "class_changes", "vowel_changes", "dictionary", "stand_in", "code", "path", "assigned", "named", "word_before",
]
DICTIONARY_WORDS = 1000


def assigned_values(documents: DataFrame) -> DataFrame:
    """Each value assigned to a secret name, of any length and characters, as in `candidates`.

    A quoted value ends at its closing quote or the line's end, any other at a blank or quote.
    """
    start = F.lit(ASSIGNED + VALUE_START)
    parts = F.split("text", start)
    pieces = F.arrays_zip(F.regexp_extract_all("text", start, F.lit(0)).alias("name"), parts.alias("left"), F.slice(parts, 2, 1 << 30).alias("rest"))
    each = texts(documents).where(F.regexp_like("text", start)).select("doc_id", F.explode(pieces).alias("x")).select("doc_id", "x.*").where("name is not null")
    value = F.when(F.col("name").rlike(r"""\\["'`]$"""), F.regexp_extract("rest", r"""^[^"'`\\\n]+""", 0))
    # Escaped characters are blanked to find the closing quote, however many there are.
    blanked = F.regexp_replace(F.regexp_extract("rest", r"^[^\n]*", 0), r"\\.", "  ")
    for quote in "\"'`":
        value = value.when(F.col("name").endswith(quote), F.left("rest", F.length(F.regexp_extract(blanked, rf"^[^{quote}\\]*", 0))))
    value = value.otherwise(F.regexp_extract("rest", r"""^[^\s"'`]+?(?=[,;]?(?:[\s"'`]|$))""", 0))
    found = each.withColumn("found", value).where("found != ''")
    return found.select("doc_id", "found", F.expr("right(concat(left, name), 40)").alias("before"), F.expr("substring(rest, length(found) + 1, 20)").alias("after"))


def candidates(documents: DataFrame) -> DataFrame:
    """Each candidate of each text: `doc_id`, `found`, up to 40 characters `before` it and 20 `after` it.

    These are all long unbroken strings and all values assigned to a secret
    name. A string that a text repeats counts once for each different
    surrounding. Null texts have none.
    """
    text = texts(documents).where(F.col("text").rlike(CANDIDATE))
    around = F.regexp_extract_all("text", F.lit(rf"(?s)(?<![A-Za-z0-9+/_\-])({CANDIDATE})"), F.lit(1))
    each = text.select("doc_id", "text", F.explode(F.array_distinct(around)).alias("found"))
    parts = each.select("doc_id", "found", F.split("text", F.concat(F.lit(r"(?<![A-Za-z0-9+/_\-])\Q"), "found", F.lit(r"\E(?![A-Za-z0-9+/_\-])"))).alias("parts"))
    sides = F.expr("array_distinct(transform(sequence(0, size(parts) - 2), i -> struct(right(parts[i], 40) as before, left(parts[i + 1], 20) as after)))")
    runs = parts.where("size(parts) > 1").select("doc_id", "found", F.explode(sides).alias("side")).select("doc_id", "found", "side.before", "side.after")
    return runs.where(~named()).union(assigned_values(documents)).distinct()


def named() -> Column:
    """Whether a candidate is the value assigned to a secret name."""
    return F.col("before").rlike(ASSIGNED + r"""(?:\\?["'`])?$""")


def common_words(documents: DataFrame) -> list[str]:
    """The DICTIONARY_WORDS most frequent words of three or more letters."""
    words = documents.select(F.explode(F.split(F.lower("text"), r"[^a-z]+")).alias("word")).where("length(word) >= 3")
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    return [r.word for r in top.collect()]


def described(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the forest's FEATURES to candidates."""
    size = F.length("found")
    share = lambda pattern: F.regexp_count("found", F.lit(pattern)) / size
    changes = r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"
    turns = r"(?i)(?<=[aeiou])(?=[b-df-hj-np-tv-z])|(?<=[b-df-hj-np-tv-z])(?=[aeiou])"
    known = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"
    near = F.substring_index(F.trim("before"), "\n", -1)
    columns = {
        "length": size.cast("double"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "class_changes": share(changes),
        "vowel_changes": share(turns),
        "dictionary": 1 - F.length(F.regexp_replace(F.lower("found"), known, "")) / size,
        "stand_in": 1 - F.length(F.regexp_replace("found", STAND_IN_WORDS, "")) / size,
        "code": F.col("found").rlike(CODE).cast("double"),
        "path": (F.regexp_count("found", F.lit("/")) + F.col("before").rlike(r"[/.\\]$").cast("int") + F.col("after").rlike(r"^[./\\]").cast("int")).cast("double"),
        "assigned": F.col("before").rlike(r"""[=:]>?\s*\\?["'`]?$""").cast("double"),
        "named": near.rlike(SECRET_NAMES).cast("double"),
        "word_before": F.length(F.regexp_extract("before", r"([A-Za-z]+)[^A-Za-z]*$", 1)).cast("double"),
    }
    return found.withColumns(columns)


def labelled_by_format(found: DataFrame) -> DataFrame:
    """Label described findings by published key formats and assignments to secret names, where nobody has checked any.

    A string of letters alone that nothing names is labelled as harmless, and
    so is such a number. The rest gets no label and is left to the forest;
    so are named values that hold a stand-in's words or look like code.
    """
    harmless = F.col("found").rlike(r"^([A-Za-z\-]+|[0-9\-]+)$") & ~named()
    plain = (F.col("stand_in") == 0) & (F.col("code") == 0)
    label = F.when(F.col("found").rlike(KEY_FORMATS) | (named() & plain), 1.0).when(harmless, 0.0)
    return found.withColumn("label", label).where("label is not null")


def train_forest(findings: DataFrame, examples: DataFrame | None = None, rows: int = 5000) -> RandomForestClassificationModel | None:
    """A forest from described findings with `label` (1: a secret), or None if either label is missing.

    Fitted on up to `rows` findings of each label, drawn by a hash, and on all `examples`.
    """
    drawn = [findings.where(F.col("label") == v).orderBy(F.xxhash64("found", "before"), "found", "before").limit(rows) for v in (0.0, 1.0)]
    picked = [df.select("label", *FEATURES) for df in (*drawn, *([examples] if examples else []))]
    sample = stored(reduce(DataFrame.union, picked), "secret_sample")
    if sample.select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample.coalesce(1))
    return RandomForestClassifier(numTrees=20, maxDepth=8, featureSubsetStrategy="0.5", seed=1).fit(vectors)


def find_secrets(documents: DataFrame, findings: DataFrame | None = None, least: float = 0.5) -> DataFrame:
    """Secrets of all texts: `doc_id`, `found`, `before`, `after` and `score` of at least `least`.

    `findings` are checked ones with `found`, `before`, `after` and `label`; if
    they lack either label, nothing can be learned and no secret is returned.
    Without them, the forest learns from those of the documents whose format
    tells what they are, and from made-up examples of secrets and of what
    stands in for them (`changeme`, `<your-password>`, `os.environ[`). Null and
    empty texts hold no secret; rows that share an id are searched one by one.
    """
    dictionary = common_words(documents)
    found = stored(described(candidates(documents), dictionary), "secret_candidates")
    if findings is None:
        model = train_forest(labelled_by_format(found), described(labelled_examples(documents.sparkSession), dictionary))
    else:
        model = train_forest(described(findings, dictionary))
    columns = ["doc_id", "found", "before", "after"]
    if model is None:
        return found.select(*columns, F.lit(0.0).alias("score")).where("false")
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found))
    return scored.select(*columns, vector_to_array("probability")[1].alias("score")).where(F.col("score") >= least)


def mask_secrets(documents: DataFrame, secrets: DataFrame) -> DataFrame:
    """The documents with every found secret overwritten by as many asterisks; nothing else changes.

    A secret is hidden wherever its text repeats it, but a COMMON one only
    where it is assigned to a secret name.
    """
    marked = maybe_among(documents, secrets.select("doc_id").distinct())
    by_doc = secrets.groupBy(F.col("doc_id").alias("_doc")).agg(F.sort_array(F.collect_set("found"), asc=False).alias("_secrets"))

    def hide(text: Column, secret: Column) -> Column:
        stars = F.repeat(F.lit("*"), F.length(secret))
        quoted = F.concat(F.lit(r"\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
        there = F.regexp_replace(text, F.concat(F.lit(f"({ASSIGNED}{VALUE_START})"), quoted), F.concat(F.lit("$1"), stars))
        return F.when(secret.rlike(COMMON), there).otherwise(F.replace(text, secret, stars))

    hidden = marked.where("_maybe").join(by_doc, F.col("doc_id") == F.col("_doc"), "left").withColumn(
        "text", F.aggregate(F.coalesce("_secrets", F.expr("cast(array() as array<string>)")), F.col("text"), hide)
    )
    return marked.where("not _maybe").select(*documents.columns).union(hidden.select(*documents.columns))
