"""Secret scan with corpus-wide ownership counts, in DataFrame operations only.

Patterns find candidate credentials in each text.  The candidates' hashes are
then counted over the whole corpus by distinct repository and distinct owner: a
value that many owners carry is a copied example, while one that stays with an
owner or two looks live.  Three kinds are reported wherever they match; a fourth,
long opaque tokens without a keyword or a known prefix, is reported only if its
ownership says that it is live.

Defined results: a null or empty text has no spans; positions count code
points, with the end excluded; rows with equal ids are scanned separately and
each gives a row; rows without repository and owner count as one unnamed owner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadcast.llm.corpus import read_table
from roadcast.session import work_dir

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{16,}"       # at least 20 characters
HEX = r"[0-9a-f]{24,}"
OPAQUE = r"[A-Za-z0-9_-]{28,}"
LEAST_ASSIGNED = 6
KINDS = ["assign", "access", "hex", "opaque"]
MOST_LIVE_OWNERS = 2


def _matches(kind: int, pattern: str, pieces: Column) -> Column:
    """Matches of one kind: the text before each (back to the last) and itself.

    ``pieces`` is the text split by the same pattern.
    """
    found = F.when(F.size(pieces) > 1, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))

    def describe(before: Column, match: Column) -> Column:
        value, counts = match, F.lit(True)
        if kind == 0:
            value = F.regexp_extract(match, pattern, 2)
            counts = F.length(value) >= LEAST_ASSIGNED
        if kind == 3:
            counts = match.rlike("[0-9]") & match.rlike("[a-z]") & match.rlike("[A-Z]")
        return F.struct(F.lit(kind).alias("kind"), F.length(before).alias("gap"),
                        F.length(match).alias("size"), counts.alias("counts"),
                        F.xxhash64(value).alias("value"))

    pairs = F.zip_with(F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0))), found, describe)
    return F.coalesce(pairs, F.array().cast(
        "array<struct<kind:int,gap:int,size:int,counts:boolean,value:bigint>>"))


def find_candidates(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """One row per match with its position, and one for each text without any."""
    patterns = [ASSIGN, ACCESS, HEX, OPAQUE]
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"), repository.alias("repository"),
        owner.alias("owner"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = texts.select("*", *(F.split("text", p, -1).alias(f"pieces_{i}") for i, p in enumerate(patterns)))
    matches = pieces.select(
        "row", "doc_id", "text_hash", "repository", "owner",
        F.posexplode_outer(F.concat(*(_matches(i, p, F.col(f"pieces_{i}")) for i, p in enumerate(patterns)))))
    so_far = Window.partitionBy("row", "col.kind").orderBy("pos")
    return (matches.withColumn("end", F.sum(F.col("col.gap") + F.col("col.size")).over(so_far))
            .select("row", "doc_id", "text_hash", "repository", "owner", "col.kind", "col.counts", "col.value",
                    (F.col("end") - F.col("col.size")).alias("start"), "end"))


def count_owners(candidates: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each candidate value."""
    return (candidates.where("counts").select("value", "repository", "owner").distinct()
            .groupBy("value").agg(
                F.count_distinct(F.coalesce("repository", F.lit(""))).alias("n_repositories"),
                F.count_distinct(F.coalesce("owner", F.lit(""))).alias("n_owners")))


def scan_secrets(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """Secret spans of each row of ``doc_id``, ``text``, judged by their ownership.

    Returns per row ``doc_id``, ``text_hash`` and ``found``: structs of ``start``, ``kind``
    (position in ``KINDS``), ``end``, ``n_repositories``, ``n_owners`` and
    ``live``, ordered by start and kind.
    """
    work_dir(docs.sparkSession)
    candidates = find_candidates(docs, repository, owner).checkpoint()
    valued = candidates.where("value is not null")      # most rows have no candidate
    judged = (valued.join(count_owners(valued), "value", "left")
              .unionByName(candidates.where("value is null"), allowMissingColumns=True)
              .withColumn("live", F.col("n_owners") <= MOST_LIVE_OWNERS))
    reported = F.col("counts") & ((F.col("kind") < KINDS.index("opaque")) | F.col("live"))
    spans = F.collect_list(F.when(reported, F.struct(
        "start", "kind", "end", "n_repositories", "n_owners", "live")))
    return judged.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("text_hash").alias("text_hash"), F.sort_array(spans).alias("found")).drop("row")


def redact_secrets(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """The same rows, with ``[SECRET]`` or ``[EXAMPLE]`` in place of each span.

    The latter stands for a value that many owners carry.  Overlapping spans
    are replaced together.  All columns of ``docs`` are kept as they are.
    """
    found = (scan_secrets(docs, repository, owner).where(F.size("found") > 0)
             .dropDuplicates(["doc_id", "text_hash"])
             .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("found").alias("_found")))

    text = F.col("doc.text")

    def cut(done: Column, span: Column) -> Column:
        mark = F.when(span["live"], "[SECRET]").otherwise("[EXAMPLE]")
        before = F.substring(text, done["end"] + 1, span["start"] - done["end"])
        return F.struct(
            F.greatest(done["end"], span["end"]).alias("end"),
            F.when(span["start"] < done["end"], done["parts"])
            .otherwise(F.concat(done["parts"], F.array(before, mark))).alias("parts"))

    start = F.struct(F.lit(0).cast("long").alias("end"), F.array().cast("array<string>").alias("parts"))
    redacted = F.aggregate("_found", start, cut, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["end"] + 1, F.length(text))))
    # one column for the whole row: its names cannot clash with those of the spans
    rows = docs.select(F.struct("*").alias("doc"))
    joined = rows.join(found, F.col("doc.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash")), "left")
    return joined.select(F.when(F.col("_found").isNull(), F.col("doc")).otherwise(
        F.col("doc").withField("text", redacted)).alias("doc")).select("doc.*")


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _is_kind(kind: int):
    return lambda span: span["kind"] == kind


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secret spans of every document.

    A document's source is its owner; each language of a source counts as a
    repository.
    """
    docs = read_table(spark, tables_dir, "documents")
    found = scan_secrets(docs, F.concat_ws("/", "source", "lang"), F.col("source"))
    base = F.filter("found", lambda s: s["kind"] < KINDS.index("opaque"))
    return found.select(
        "doc_id",
        *(F.size(F.filter("found", _is_kind(i))).cast("long").alias(f"n_{KINDS[i]}")
          for i in range(3)),
        F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["live"])).cast("long").alias("n_live"))
