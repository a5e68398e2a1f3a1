"""Find credentials in texts: patterns propose, a random forest removes false positives.

Every long run of letters, digits and key punctuation is a candidate, and so is every
shorter value that follows a word for a credential.  Most are not secrets: long words,
checksums, commit ids, UUIDs, placeholders, file names.  A random forest, trained on
labelled findings, decides from a candidate's length, its changes between kinds of
characters, the shares that dictionary words and common letter pairs cover, the path
it lies under and the text before it.

Only built-in functions and Spark's own forest are used.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.session import scratch_dir
from loomstat.sources.tables import read_table

#: ``=`` at the end of a value is padding; before more text it ends a name.
PADDING = r"(?:={1,2}(?!=|[\"'`]?[\w+/.~$-]))?"
_KEY, _OPEN = r"A-Za-z0-9+/_.~-", r"\s\"'`,;:=<>(){}\[\]&?|\\"
#: A run of 12 or more key characters; a full stop after it belongs to the sentence.
VALUE = rf"(?<![{_KEY}])(?=[+/_.~-]*[A-Za-z0-9])[{_KEY}]{{11,}}[A-Za-z0-9+/_~-]{PADDING}"
#: After a word for a credential: anything between white space, quotes, brackets and separators.
NAMED_VALUE = rf"(?<![^{_OPEN}])(?=[^{_OPEN}\p{{L}}\p{{N}}]*[\p{{L}}\p{{N}}])[^{_OPEN}]*[^{_OPEN}.]{PADDING}"
#: Characters of text before a candidate that are looked at.
CONTEXT = 100
#: Words that occur in names and placeholders rather than in generated keys.
DICTIONARY = (
    "access", "account", "api", "auth", "build", "change", "client", "code", "commit", "config", "data", "default",
    "demo", "dummy", "example", "file", "get", "here", "image", "index", "insert", "key", "local", "main", "name",
    "password", "path", "photo", "placeholder", "project", "public", "release", "replace", "report", "sample", "secret",
    "server", "service", "set", "source", "string", "temp", "test", "text", "the", "token", "update", "user", "value",
    "version", "your",
)
#: Pairs of letters that fill words of European languages but not random keys.
LETTER_PAIRS = (
    "th|he|in|er|an|re|on|at|en|nd|ti|es|or|te|ed|is|it|al|ar|st|to|nt|ng|se|ha|as|ou|io|le|ve|co|me|de|hi|ri|ro|ic|ne|"
    "ra|ce|li|ch|ll|be|ma|si|om|ur|un|ei|ie|ge|qu|ue|os|la|sc|ss|ta|ca|do|el|il|us|tr|pr|no|su|ec|ac|po|pe|di|so|wa|ho")
#: Words before a candidate that name a credential, and words that name look-alikes.
CREDENTIAL_WORDS = (r"token|secret|passw|passphrase|pwd|api[_-]?key|access[_-]?key|private[_-]?key|credential|bearer|"
                    r"authorization|\bkey[\"'`]?\s?[:=]")
LOOKALIKE_WORDS = r"\b(?:commit|sha\d*|md5|checksum|digest|hash|uuid|guid|id|etag|isbn|order|file|image|version)\b"
#: A text's end that gives the name of a credential its value.
ASSIGNED = (rf"(?i)(?:(?:{CREDENTIAL_WORDS}|\bkey)[\w-]*[\"'`]?\s*(?:[:=>]|\bis\b)|\bkey[\"'`]?\s?[:=]|\bbearer|\bbasic)"
            r"[\s\"'`(\[{]*$")
TEST_PATH = r"(?i)\b(?:test|tests|spec|fixture|fixtures|example|examples|sample|samples|doc|docs)\b"
FEATURES = ("length", "transitions", "digits", "capitals", "covered", "pairs", "test_path", "credential", "lookalike",
            "assigned")


def candidates(texts: DataFrame, *, keep: tuple[str, ...] = ("doc_id",), text_col: str = "text",
               path_col: str | None = None) -> DataFrame:
    """One row per candidate: the ``keep`` columns, ``place`` (word number from 0), ``value``, ``before`` and ``path``.

    ``before`` is the text before the candidate: the start of its own word and the
    three words before that, of which the last ``CONTEXT`` characters count.  A word
    can hold several candidates.
    """
    path = F.coalesce(F.col(path_col), F.lit("")) if path_col else F.lit("")
    credential = f"(?i){CREDENTIAL_WORDS}"
    split = texts.select(*keep, path.alias("path_"), F.split(F.col(text_col), r"\s+").alias("words_"),
                         F.col(text_col).rlike(credential).alias("names_"))

    def chosen(word: Column, i: Column) -> Column:
        lead = F.concat_ws(" ", F.slice("words_", F.greatest(i - 2, F.lit(1)), F.least(i, F.lit(3))), F.lit(""))
        named = F.col("names_") & F.concat(lead, word).rlike(credential)
        return F.when(named | word.rlike(VALUE), F.struct(
            i.alias("place"), word.alias("word_"), lead.alias("lead_"), named.alias("named_")))

    words = split.select(*keep, "path_", F.inline(
        F.filter(F.transform("words_", chosen), lambda c: c.isNotNull())))

    def pieces(pattern: str) -> Column:
        """The word cut after each value; the end of the word has an empty value."""
        whole = F.lit(f"(?s)(.*?)(?:({pattern})|\\z)")
        return F.arrays_zip(F.regexp_extract_all("word_", whole, F.lit(1)).alias("gap"),
                            F.regexp_extract_all("word_", whole, F.lit(2)).alias("value"))

    cut = words.withColumn("pieces_", F.when(F.col("named_"), pieces(NAMED_VALUE)).otherwise(pieces(VALUE)))

    def candidate(piece: Column, j: Column) -> Column:
        earlier = F.transform(F.slice("pieces_", F.greatest(j - 2, F.lit(1)), F.least(j, F.lit(3))),
                              lambda p: F.concat(p["gap"], p["value"]))
        before = F.concat(F.when(j <= 3, F.col("lead_")).otherwise(""), F.array_join(earlier, ""), piece["gap"])
        return F.struct(piece["value"].alias("value"), F.right(before, F.lit(CONTEXT)).alias("before"))

    found = cut.select(*keep, "place", F.col("path_").alias("path"), F.inline(F.transform("pieces_", candidate)))
    return found.where((F.length("value") >= 12) | (F.col("value") != "") & F.col("before").rlike(credential)) \
        .select(*keep, "path", "place", "value", "before")


def with_features(found: DataFrame) -> DataFrame:
    """Add the forest's inputs to rows with ``value``, ``before`` and ``path``."""
    size = F.length("value")
    changes = r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"
    uncovered = F.length(F.regexp_replace(F.lower("value"), "|".join(sorted(DICTIONARY, key=len, reverse=True)), ""))
    # the last name before a value is the one that counts
    named = F.regexp_extract("before", f"(?is)^.*(?:({CREDENTIAL_WORDS})|({LOOKALIKE_WORDS}))", 1)
    alike = F.regexp_extract("before", f"(?is)^.*(?:({CREDENTIAL_WORDS})|({LOOKALIKE_WORDS}))", 2)
    return found.withColumns({
        "length": size.cast("double"),
        "transitions": F.regexp_count("value", F.lit(changes)) / size,
        "digits": F.regexp_count("value", F.lit("[0-9]")) / size,
        "capitals": F.regexp_count("value", F.lit("[A-Z]")) / size,
        "covered": 1 - uncovered / size,
        "pairs": 2 * F.regexp_count(F.lower("value"), F.lit(LETTER_PAIRS)) / size,
        "test_path": F.col("path").rlike(TEST_PATH).cast("double"),
        "credential": (named != "").cast("double"),
        "lookalike": (alike != "").cast("double"),
        "assigned": F.col("before").rlike(ASSIGNED).cast("double"),
    })


#: Ordinary words for generated look-alikes.
PROSE = (
    "the", "of", "was", "and", "given", "with", "river", "under", "stone", "morning", "expired", "required", "because",
    "und", "nicht", "werden", "pour", "dans", "cette", "para", "como", "entre", "lost", "between", "management",
    "information", "international", "responsibility", "understanding", "characteristics", "Geschwindigkeit",
    "Verantwortung", "Wissenschaftler", "gouvernement", "particulièrement", "responsabilidad", "administración",
    "environmental", "representative", "straightforward",
)


def example_findings(spark: SparkSession, rows: int = 12000) -> DataFrame:
    """Generated labelled findings, for users who have none: ``value, before, path, is_secret``.

    Half are random keys and passwords in common formats after a credential's name;
    half are look-alikes.  All values are made from hashes of row numbers and open nothing.
    """
    hexes = F.sha2(F.col("id").cast("string"), 256)
    letters = F.regexp_replace(F.base64(F.unhex(hexes)), "[+/=]", "x")
    no_digits = F.translate(letters, "0123456789", "kQwZrTbNvH")
    drawn = F.xxhash64("id")

    def pick(values: tuple[str, ...], salt: int) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(values))).cast("int"))

    def finding(value: Column, *before: str) -> Column:
        return F.struct(value.alias("value"), pick(before, 1).alias("before"))

    size = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(8)).cast("int")
    naming = ('token = "', 'password = "', "password =", "DB_PASSWORD=", 'CLIENT_SECRET="', '{"commit":"4be1","token":"',
              "https //api.example.com/v1/items?key=", '"api_key":"', "secret:", "the admin password is")
    prose = ("and then there was", "the token for", "a secret", "password", "we saw that", "in the", "the password of the")
    secrets = F.array(
        finding(F.substring(hexes, 1, 40), *naming),
        finding(F.substring(hexes, 1, 32), *naming),
        finding(letters, "export CLIENT_SECRET=", *naming),
        finding(F.concat(F.lit("AKIA"), F.upper(F.substring(letters, 1, 16))), "aws access_key_id =", *naming),
        finding(F.concat(F.lit("ghp_"), F.substring(letters, 1, 36)), "Authorization: Bearer", *naming),
        finding(F.substring(letters, 1, 16), *naming),
        finding(F.substring(no_digits, 1, 16), *naming),
        finding(F.substring(letters, F.lit(1), size + 4), *naming),
        finding(F.concat(pick(PROSE, 3), F.pmod(drawn, F.lit(9000)) + 10, pick(("", "!", "#"), 4)), *naming))
    others = F.array(
        finding(F.substring(hexes, 1, 40), "fixed in commit", '{"token":"x81","commit":"', "commit:"),
        finding(hexes, "file checksum sha256", '"sha256":"'),
        finding(F.regexp_replace(hexes, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"), "with id", '"id":"'),
        finding(F.concat(F.lit("your_api_key_here_"), F.col("id") % 100), *naming),
        finding(F.concat(F.lit("image-report-2024-"), F.col("id") % 1000, F.lit(".png")), "see the file"),
        finding(F.rpad(F.regexp_replace(hexes, "[a-f]", ""), 16, "7"), "and then there was"),
        finding(F.concat(F.lit("user.name"), F.col("id") % 100, F.lit("mail.example.com")), "write to"),
        finding(F.concat(F.lit("test_password_"), F.col("id") % 1000), *naming),
        finding(pick(PROSE, 5), *prose),
        finding(F.concat(pick(PROSE, 5), pick(("-", "/", "_", "."), 6), pick(PROSE, 7)), *prose),
        finding(F.concat(F.lit("//"), pick(PROSE, 5), F.lit(".example.com/"), pick(PROSE, 7)), "see https:", "token from https:"),
        finding(F.upper(F.concat_ws("_", pick(DICTIONARY, 5), pick(DICTIONARY, 7))), "export", '{"', "and"),
        finding(pick(DICTIONARY, 5), *prose, *naming),
        finding(pick(("true", "false", "null", "8080", "on", "eu-west-1"), 5), '"api_key":"9f3","on":', "token=9f3&port="))
    chosen = F.when(F.col("id") % 2 == 0, F.get(secrets, F.pmod(drawn, F.lit(9)).cast("int"))) \
        .otherwise(F.get(others, F.pmod(drawn, F.lit(14)).cast("int")))
    path = F.when((F.col("id") % 2 == 1) & (drawn % 3 == 0), "tests/fixtures").otherwise("src/app")
    return spark.range(rows).select(chosen.alias("c"), path.alias("path"), (F.col("id") % 2 == 0).alias("is_secret")) \
        .select("c.value", "c.before", "path", "is_secret")


def train_forest(labelled: DataFrame, *, trees: int = 20, depth: int = 6, seed: int = 1) -> PipelineModel:
    """Train on labelled findings with ``value, before, path, is_secret``; nulls in any of them leave a row out."""
    rows = with_features(labelled.dropna()).withColumn("label", F.col("is_secret").cast("double"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, probabilityCol="chances")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(rows)


def find_secrets(docs: DataFrame, forest: PipelineModel, *, id_col: str = "doc_id", text_col: str = "text",
                 path_col: str | None = None) -> DataFrame:
    """Every candidate of every text: the id, ``place``, ``value``, ``probability`` and ``is_secret``.

    Null and empty texts have no candidates; a value that occurs several times has
    a row for each.
    """
    found = with_features(candidates(docs, keep=(id_col,), text_col=text_col, path_col=path_col))
    chance = F.get(vector_to_array("chances"), F.lit(1))
    return forest.transform(found).select(id_col, "place", "value", chance.alias("probability"),
                                          (chance >= 0.5).alias("is_secret"))


def redact_secrets(docs: DataFrame, forest: PipelineModel, *, id_col: str = "doc_id", text_col: str = "text",
                   path_col: str | None = None, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret value in a text replaced by ``mark``; other rows and columns stay as they are.

    A value is replaced wherever it stands alone, not inside longer words.  Rows with
    equal ids, null included, share their findings.  Other columns may have any names.
    """
    spark, path = docs.sparkSession, scratch_dir(docs.sparkSession, "secret-findings")
    secrets = find_secrets(docs, forest, id_col=id_col, text_col=text_col, path_col=path_col).where("is_secret")
    # longest first, so that no value is cut by a shorter one inside it
    secrets.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_set(
        F.struct(F.length("value").alias("size"), "value")), asc=False).alias("secrets")).write.parquet(path)
    any_value = F.array_join(F.transform("secrets", lambda s: F.concat(F.lit(r"\Q"), s["value"], F.lit(r"\E"))), "|")
    pattern = F.concat(F.lit("(?<![A-Za-z0-9])(?:"), any_value, F.lit(")(?![A-Za-z0-9])"))
    plain_mark = mark.replace("\\", r"\\").replace("$", r"\$")
    text = F.col("row")[text_col]
    clean = F.when(F.col("secrets").isNull(), text).otherwise(F.regexp_replace(text, pattern, F.lit(plain_mark)))
    found = spark.read.parquet(path)
    return docs.select(F.struct("*").alias("row")).join(found, F.col("row")[id_col].eqNullSafe(F.col("id")), "left") \
        .select(*((clean if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates in all documents with the forest's verdict; values are shown by their first characters and a digest."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_secrets(docs, train_forest(example_findings(spark)), path_col="source")
    return found.select("doc_id", "place", F.concat(F.substring("value", 1, 4), F.lit("...")).alias("preview"),
                        F.sha2("value", 256).alias("value_sha256"), "probability", "is_secret")
